WITH grants AS (
    SELECT DISTINCT erp_user, account_manager
    FROM setup_codes
    WHERE kind = 'visibility' AND visibility_type = 'all' AND erp_user IS NOT NULL
)
SELECT erp_user, count(DISTINCT customer_number) AS customers, count(sold_order_id) AS checkouts,
       coalesce(sum(total_price), 0) AS total_price
FROM grants
LEFT JOIN customer_accounts USING (account_manager)
LEFT JOIN sold_orders USING (customer_number)
GROUP BY erp_user
