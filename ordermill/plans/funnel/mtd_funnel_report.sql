WITH periods(period, today) AS (
    VALUES ('this_year', DATE '2018-03-21'), ('last_year', DATE '2018-03-21' - 364)
), days AS (
    SELECT period AS of_period, other.fiscal_date, other.fiscal_date < today AS is_past,
           other.business_day_of_month <= anchor.business_day_of_month AS is_reached
    FROM periods
    JOIN fiscal_calendar AS anchor ON anchor.fiscal_date = today
    JOIN fiscal_calendar AS other USING (fiscal_year, fiscal_month)
), with_designer AS (
    FROM funnel_facts
    WHERE kind = 'opportunity' AND assigned_flag = 1 AND designer_owner <> 'To Be Assigned'
      AND coalesce(status, '') NOT IN ('Duplicate', 'Training or Test Data')
)
SELECT period,
       (SELECT coalesce(sum(sessions), 0)::BIGINT FROM funnel_facts JOIN days ON fiscal_date = activity_date
        WHERE of_period = period AND is_past AND kind = 'activity') AS sessions,
       (SELECT count(DISTINCT contact_id) FROM funnel_facts JOIN days ON fiscal_date = created_date
        WHERE of_period = period AND is_past AND kind = 'contact') AS leads,
       (SELECT count(DISTINCT opportunity_id) FROM with_designer JOIN days ON fiscal_date = assigned_date
        WHERE of_period = period AND is_past)
       + (SELECT count(DISTINCT opportunity_id) FROM with_designer JOIN days ON fiscal_date = created_date
          WHERE of_period = period AND is_past
            AND creator_name IN (SELECT creator_name FROM setup_codes WHERE kind = 'designer_creator')) AS assigned,
       (SELECT count(DISTINCT opportunity_id) FROM funnel_facts JOIN days ON fiscal_date = packet_sent_date
        WHERE of_period = period AND is_past AND kind = 'opportunity') AS designed,
       (SELECT count(DISTINCT opportunity_id) FROM funnel_facts JOIN days ON fiscal_date = erp_order_date
        WHERE of_period = period AND is_reached AND kind = 'conversion' AND checkout_amount >= 1000) AS sold
FROM periods
