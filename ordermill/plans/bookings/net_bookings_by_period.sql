WITH lines AS (
    SELECT DISTINCT order_number, line_number, branch, sales, order_date, cancel_date FROM sales_details
), entries AS (
    SELECT order_date::DATE AS fiscal_date, branch, coalesce(sales, 0) AS booked, 0 AS reversed
    FROM lines WHERE cancel_date IS NULL OR cancel_date <> order_date
    UNION ALL
    SELECT cancel_date::DATE, branch, 0, coalesce(sales, 0) FROM lines WHERE cancel_date <> order_date
)
SELECT CASE grouping(fiscal_year, fiscal_month, branch)
           WHEN 0 THEN 'branch' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
       END AS level,
       fiscal_year, fiscal_month, branch,
       sum(booked) AS booked_sales, sum(reversed) AS reversed_sales, sum(booked) - sum(reversed) AS net_sales
FROM entries
JOIN fiscal_calendar USING (fiscal_date)
GROUP BY ROLLUP (fiscal_year, fiscal_month, branch)
HAVING count(*) > 0
