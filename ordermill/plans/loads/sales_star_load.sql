SELECT order_number, line_number, branch, customer_number, item, quantity, sales, cost, effective_date,
       fiscal_year, fiscal_month, week_seq, customer_type, designer_location, designer_name, product_number,
       product_type
FROM sales_details
LEFT JOIN fiscal_calendar ON fiscal_date = effective_date
LEFT JOIN customer_accounts USING (customer_number)
LEFT JOIN (SELECT DISTINCT ON (product_code) * FROM products ORDER BY product_number) ON product_code = item
