SELECT * EXCLUDE (cards)
FROM sold_orders
WHERE create_date >= DATE '2017-12-31'
ORDER BY sold_order_id DESC
