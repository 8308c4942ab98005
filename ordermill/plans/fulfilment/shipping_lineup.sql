WITH open_orders AS (
    SELECT order_number, count(*) AS open_lines, min(request_date) AS first_request_date,
           coalesce(sum(quantity * unit_volume), 0) AS volume
    FROM sales_details
    WHERE is_open = 1 AND branch IN (5000, 5200) AND request_date >= DATE '2018-03-01'
      AND NOT starts_with(item, 'SV')
    GROUP BY order_number
), web_lines AS (
    SELECT order_number, quantity, system_number IS NOT NULL AS in_system, work_order_type IS NOT NULL AS is_built
    FROM cart_items
    JOIN products USING (product_number)
    JOIN web_orders USING (order_id)
    WHERE cart_item_status <> 'D' AND order_status <> 'D' AND NOT starts_with(product_code, 'SV0')
)
SELECT open_orders.*,
       coalesce(sum(quantity) FILTER (in_system AND is_built), 0)::BIGINT AS cabinets,
       coalesce(sum(quantity) FILTER (NOT in_system AND NOT is_built), 0)::BIGINT AS accessories,
       coalesce(sum(quantity) FILTER (NOT in_system AND is_built), 0)::BIGINT AS other_pieces
FROM open_orders
LEFT JOIN web_lines USING (order_number)
GROUP BY ALL
