SELECT * EXCLUDE (cards) FROM sold_orders ORDER BY sold_order_id LIMIT 1000
