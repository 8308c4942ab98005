WITH lines AS (
    SELECT DISTINCT order_number, line_number, branch, sales, order_date, ship_date, cancel_date
    FROM sales_details
    WHERE order_date IS NOT NULL AND branch IS NOT NULL
), spans AS (
    SELECT branch, order_date::DATE AS opened, least(ship_date::DATE, cancel_date::DATE, DATE '9999-12-31') AS closed,
           count(*) AS lines, sum(sales) AS sales
    FROM lines
    GROUP BY ALL
), branch_days AS (
    SELECT branch, unnest((SELECT list(fiscal_date) FROM fiscal_calendar)) AS fiscal_date
    FROM (SELECT DISTINCT branch FROM lines)
)
SELECT fiscal_date, branch_days.branch, coalesce(sum(lines), 0)::BIGINT AS open_lines,
       coalesce(sum(sales), 0) AS open_sales
FROM branch_days
LEFT JOIN spans ON spans.branch = branch_days.branch AND opened <= fiscal_date AND fiscal_date < closed
GROUP BY ALL
