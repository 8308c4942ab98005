SELECT designer_location, designer_name, fiscal_year, fiscal_month,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT order_number) FILTER (starts_with(item, '0-')) AS accessory_orders,
       accessory_orders / order_count AS attach_rate
FROM sales_details
JOIN customer_accounts USING (customer_number)
JOIN fiscal_calendar ON fiscal_date = effective_date
WHERE cancel_date IS NULL AND designer_location IS NOT NULL
GROUP BY designer_location, designer_name, fiscal_year, fiscal_month
