SELECT * EXCLUDE (ship_to_numbers)
FROM customer_accounts
WHERE customer_type IS NOT NULL
ORDER BY customer_number
LIMIT 100
