WITH so_far AS (
    SELECT other.fiscal_date
    FROM fiscal_calendar AS today
    JOIN fiscal_calendar AS other USING (fiscal_year, fiscal_month)
    WHERE today.fiscal_date = DATE '2018-03-21' AND other.fiscal_date < today.fiscal_date
)
SELECT count(DISTINCT opportunity_id) AS designed
FROM funnel_facts
WHERE kind = 'opportunity' AND packet_sent_date IN (FROM so_far)
