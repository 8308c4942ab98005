SELECT order_date AS entry_date, branch, order_number, line_number, customer_number, item, quantity, sales, cost
FROM sales_details
WHERE cancel_date IS NULL OR cancel_date <> order_date
UNION
SELECT cancel_date, branch, order_number, line_number, customer_number, item, -quantity, -sales, -cost
FROM sales_details
WHERE cancel_date <> order_date
