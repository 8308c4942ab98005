WITH lines AS (
    SELECT DISTINCT customer_number, order_number, line_number, order_date, sales,
           DATE '2018-03-21' - order_date::DATE AS age
    FROM sales_details
    WHERE cancel_date IS NULL AND order_date < TIMESTAMP '2018-03-21'
)
SELECT account.customer_number, customer_type, account_manager,
       (SELECT count(DISTINCT order_id) FROM quote_headers
        WHERE customer_number = account.customer_number AND create_date < TIMESTAMP '2018-03-21') AS quotes,
       (SELECT count(*) FROM sold_orders
        WHERE customer_number = account.customer_number AND create_date < TIMESTAMP '2018-03-21') AS checkouts,
       count(DISTINCT order_number) AS erp_orders,
       min(order_date)::DATE AS first_order_day, max(order_date)::DATE AS last_order_day,
       coalesce(sum(sales), 0)::DECIMAL(38, 4) AS lifetime_sales,
       coalesce(sum(sales) FILTER (age <= 364), 0)::DECIMAL(38, 4) AS recent_sales,
       coalesce(sum(sales) FILTER (age BETWEEN 365 AND 728), 0)::DECIMAL(38, 4) AS prior_sales,
       CASE WHEN count(age) = 0 THEN 'no_orders' WHEN max(age) <= 364 THEN 'new' WHEN min(age) <= 364 THEN 'active'
            ELSE 'lapsed' END AS standing
FROM customer_accounts AS account
LEFT JOIN lines ON lines.customer_number = account.customer_number
GROUP BY account.customer_number, customer_type, account_manager
