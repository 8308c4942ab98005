WITH RECURSIVE erp_orders AS (
    SELECT order_number, min(original_order_number) AS parent FROM sales_details GROUP BY order_number
), descent AS (
    SELECT order_number, order_number AS root_order_number, 0 AS depth
    FROM erp_orders
    WHERE parent IS NULL OR parent NOT IN (SELECT order_number FROM erp_orders)
    UNION ALL
    SELECT erp_orders.order_number, root_order_number, depth + 1
    FROM descent JOIN erp_orders ON parent = descent.order_number
), costs AS (
    SELECT order_number, sum(cost) AS cost
    FROM (SELECT DISTINCT order_number, line_number, cost FROM sales_details WHERE cancel_date IS NULL)
    GROUP BY order_number
), families AS (
    SELECT descent.*, count(*) OVER kin AS family_orders, coalesce(sum(cost) OVER kin, 0) AS family_cost
    FROM descent
    LEFT JOIN costs USING (order_number)
    WINDOW kin AS (PARTITION BY root_order_number)
)
SELECT * EXCLUDE (parent) FROM erp_orders LEFT JOIN families USING (order_number)
