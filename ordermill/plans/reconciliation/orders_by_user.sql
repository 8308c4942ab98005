SELECT * EXCLUDE (addresses)
FROM web_orders
LEFT JOIN site_users USING (user_id)
WHERE create_date >= DATE '2017-12-27' AND user_id IS NOT NULL
