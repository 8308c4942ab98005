WITH promised AS (
    SELECT branch, max(promise_date)::DATE AS fiscal_date,
           if(count(ship_date) = count(*), max(ship_date)::DATE - max(promise_date)::DATE, NULL) AS days_late
    FROM sales_details
    WHERE cancel_date IS NULL AND NOT starts_with(item, 'SV')
    GROUP BY order_number, branch
)
SELECT fiscal_year, fiscal_month, branch, count(*) AS promised_orders,
       count(*) FILTER (days_late <= 0) AS on_time, count(*) FILTER (days_late > 0) AS late,
       count(*) - count(days_late) AS unshipped, avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM promised
JOIN fiscal_calendar USING (fiscal_date)
GROUP BY fiscal_year, fiscal_month, branch
