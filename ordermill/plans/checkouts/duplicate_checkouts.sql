SELECT sold_order_id, lag(sold_order_id) OVER cart AS previous_sold_order_id, user_id, total_price, create_date
FROM sold_orders
WHERE user_id IS NOT NULL AND total_price IS NOT NULL AND create_date IS NOT NULL
WINDOW cart AS (PARTITION BY user_id, total_price ORDER BY create_date, sold_order_id)
QUALIFY create_date <= lag(create_date) OVER cart + INTERVAL 300 SECOND
