WITH items AS (
    FROM cart_items JOIN products USING (product_number) WHERE order_id IS NOT NULL AND cart_item_status <> 'D'
), models AS (
    SELECT order_id, model_number, count(*) OVER (PARTITION BY model_number) AS model_orders
    FROM items
    WHERE model_number IS NOT NULL AND system_number IS NOT NULL AND work_order_type IS NOT NULL
    GROUP BY order_id, model_number
), accessories AS (
    SELECT order_id, product_code AS accessory_code, count(*) OVER (PARTITION BY product_code) AS accessory_orders
    FROM items
    WHERE starts_with(product_code, '0-')
    GROUP BY order_id, product_code
)
SELECT model_number, accessory_code,
       (row_number() OVER (PARTITION BY model_number ORDER BY count(*) DESC, accessory_code))::INT AS affinity_rank,
       count(*) AS both_orders,
       count(*) / model_orders AS confidence,
       count(*) / model_orders * (SELECT count(DISTINCT order_id) FROM items) / accessory_orders AS lift
FROM models
JOIN accessories USING (order_id)
GROUP BY model_number, accessory_code, model_orders, accessory_orders
QUALIFY affinity_rank <= 5
