WITH days AS (
    SELECT anchor.fiscal_date AS today, other.fiscal_date AS day, other.fiscal_date < anchor.fiscal_date AS is_past,
           other.business_day_of_month <= anchor.business_day_of_month AS is_reached
    FROM fiscal_calendar AS anchor
    JOIN fiscal_calendar AS other USING (fiscal_year, fiscal_month)
)
SELECT fiscal_date AS as_of_date,
       (SELECT coalesce(sum(sessions), 0)::BIGINT FROM funnel_facts JOIN days ON day = activity_date
        WHERE today = fiscal_date AND is_past AND kind = 'activity') AS sessions,
       (SELECT count(DISTINCT contact_id) FROM funnel_facts JOIN days ON day = created_date
        WHERE today = fiscal_date AND is_past AND kind = 'contact') AS leads,
       (SELECT count(DISTINCT opportunity_id) FROM funnel_facts JOIN days ON day = packet_sent_date
        WHERE today = fiscal_date AND is_past AND kind = 'opportunity') AS designed,
       (SELECT count(DISTINCT opportunity_id) FROM funnel_facts JOIN days ON day = erp_order_date
        WHERE today = fiscal_date AND is_reached AND kind = 'conversion' AND checkout_amount >= 1000) AS sold
FROM fiscal_calendar
