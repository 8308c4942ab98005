WITH runs AS (
    SELECT TIMESTAMP '2018-02-28 12:00:00' + to_weeks(range::INT) AS run_at FROM range(4)
)
SELECT (SELECT min(run_at)::DATE FROM runs WHERE create_date < run_at - INTERVAL 24 HOUR) AS run_date,
       order_id, create_date AS header_create_date, email, line.id AS id, line.line_number AS line_number,
       line.sku AS sku, line.quantity AS quantity, line.price AS price
FROM (SELECT *, unnest(details) AS line FROM sample_orders)
WHERE create_date >= DATE '2018-02-16' AND create_date < TIMESTAMP '2018-03-20 12:00:00' AND line IS NOT NULL
