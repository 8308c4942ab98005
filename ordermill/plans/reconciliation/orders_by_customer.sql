SELECT * EXCLUDE (addresses)
FROM web_orders
JOIN site_users USING (user_id)
WHERE create_date >= DATE '2017-12-01' AND customer_number IS NOT NULL
