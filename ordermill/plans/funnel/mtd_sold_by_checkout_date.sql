WITH so_far AS (
    SELECT other.fiscal_date
    FROM fiscal_calendar AS today
    JOIN fiscal_calendar AS other USING (fiscal_year, fiscal_month)
    WHERE today.fiscal_date = DATE '2018-03-21' AND other.business_day_of_month <= today.business_day_of_month
)
SELECT count(DISTINCT opportunity_id) AS sold
FROM funnel_facts
WHERE kind = 'conversion' AND checkout_amount >= 1000 AND sold_order_date IN (FROM so_far)
