WITH submitted AS (
    SELECT document_number AS order_number, product_code AS item,
           sum(coalesce(quantity, 0))::BIGINT AS submitted_quantity
    FROM cart_items
    JOIN products USING (product_number)
    WHERE document_number IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
), in_erp AS (
    SELECT order_number, item, sum(coalesce(quantity, 0))::BIGINT AS erp_quantity
    FROM (SELECT DISTINCT order_number, line_number, item, quantity FROM sales_details)
    WHERE item IS NOT NULL AND order_number IN (SELECT document_number FROM cart_items)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN erp_quantity IS NULL THEN 'dropped' WHEN submitted_quantity IS NULL THEN 'added' ELSE 'changed'
       END AS finding
FROM submitted
FULL JOIN in_erp USING (order_number, item)
WHERE submitted_quantity IS DISTINCT FROM erp_quantity
