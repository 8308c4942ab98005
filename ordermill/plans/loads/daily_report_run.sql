WITH recent AS (
    FROM sold_orders WHERE create_date >= TIMESTAMP '2018-03-20 12:00:00'
), counts(report, row_count) AS (
    SELECT 'daily_web_order_total', count(DISTINCT create_date::DATE) FROM recent
    UNION ALL
    SELECT 'recent_pro_orders', count(*)
    FROM recent JOIN customer_accounts USING (customer_number)
    WHERE customer_type = 'PRO'
    UNION ALL
    SELECT 'label_orders', count(*)
    FROM web_orders
    WHERE order_status = 'OO' AND update_date >= TIMESTAMP '2018-03-20 12:00:00'
    UNION ALL
    SELECT 'sample_order_feed', count(line)
    FROM (SELECT create_date, unnest(details) AS line FROM sample_orders)
    WHERE create_date >= DATE '2018-02-16' AND create_date < TIMESTAMP '2018-03-20 12:00:00'
)
SELECT report, TIMESTAMP '2018-03-21 12:00:00' AS as_of, row_count FROM counts
