WITH lines AS (
    SELECT DISTINCT order_number, line_number, sales_rep, invoice_date, sales, cost, comm_cost
    FROM sales_details
    WHERE counts_for_revenue = 1 AND cancel_date IS NULL
), finished AS (
    FROM fiscal_calendar
    QUALIFY max(fiscal_date) OVER (PARTITION BY fiscal_year, fiscal_month) < DATE '2018-03-21'
), months AS (
    SELECT fiscal_year, fiscal_month, sales_rep, count(*) AS invoiced_lines,
           count(*) FILTER (sales IS NULL OR cost IS NULL OR comm_cost IS NULL) AS incomplete_lines,
           coalesce(sum(sales), 0) AS invoiced_sales,
           invoiced_sales - coalesce(sum(cost), 0) AS margin,
           invoiced_sales - coalesce(sum(comm_cost), 0) AS commission_margin
    FROM lines
    JOIN finished ON fiscal_date = invoice_date::DATE
    GROUP BY fiscal_year, fiscal_month, sales_rep
)
SELECT *, sum(invoiced_sales) OVER so_far AS ytd_sales, sum(margin) OVER so_far AS ytd_margin
FROM months
WINDOW so_far AS (PARTITION BY fiscal_year, sales_rep ORDER BY fiscal_month)
