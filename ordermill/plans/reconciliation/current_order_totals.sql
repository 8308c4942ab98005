SELECT order_number, order_id, date_entered, sum(sales) AS current_total
FROM web_orders
JOIN sales_details USING (order_number)
WHERE date_entered >= DATE '2017-11-15' AND cancel_date IS NULL
GROUP BY ALL
