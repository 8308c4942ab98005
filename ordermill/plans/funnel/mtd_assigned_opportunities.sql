WITH so_far AS (
    SELECT other.fiscal_date
    FROM fiscal_calendar AS today
    JOIN fiscal_calendar AS other USING (fiscal_year, fiscal_month)
    WHERE today.fiscal_date = DATE '2018-03-21' AND other.fiscal_date < today.fiscal_date
)
SELECT count(DISTINCT opportunity_id) FILTER (assigned_date IN (FROM so_far)) AS by_assignment,
       count(DISTINCT opportunity_id) FILTER (
           created_date IN (FROM so_far)
           AND creator_name IN (SELECT creator_name FROM setup_codes WHERE kind = 'designer_creator')
       ) AS by_creation,
       by_assignment + by_creation AS assigned
FROM funnel_facts
WHERE kind = 'opportunity' AND assigned_flag = 1 AND designer_owner <> 'To Be Assigned'
  AND coalesce(status, '') NOT IN ('Duplicate', 'Training or Test Data')
