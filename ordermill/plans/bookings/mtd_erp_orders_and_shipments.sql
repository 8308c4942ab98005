WITH lines AS (
    SELECT DISTINCT order_number, line_number, branch, sales, order_date, cancel_date, ship_date FROM sales_details
), movements AS (
    SELECT order_date::DATE AS fiscal_date, branch, sales AS booked, NULL AS shipped
    FROM lines WHERE cancel_date IS NULL OR cancel_date <> order_date
    UNION ALL
    SELECT cancel_date::DATE, branch, -sales, NULL FROM lines WHERE cancel_date <> order_date
    UNION ALL
    SELECT ship_date::DATE, branch, NULL, sales FROM lines WHERE cancel_date IS NULL
), days AS (
    SELECT period, earlier.fiscal_date
    FROM (VALUES ('this_year', DATE '2018-03-21'), ('last_year', DATE '2018-03-21' - 364)) AS periods(period, today)
    JOIN fiscal_calendar AS anchor ON anchor.fiscal_date = today
    JOIN fiscal_calendar AS earlier USING (fiscal_year, fiscal_month)
    WHERE earlier.fiscal_date < today
)
SELECT period, branch, coalesce(sum(booked), 0) AS booked_sales, coalesce(sum(shipped), 0) AS shipped_sales
FROM movements
JOIN days USING (fiscal_date)
GROUP BY period, branch
