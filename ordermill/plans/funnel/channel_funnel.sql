WITH counting AS (
    SELECT *, activity_date AS fiscal_date FROM funnel_facts WHERE kind = 'activity' AND sessions IS NOT NULL
    UNION ALL
    SELECT *, created_date FROM funnel_facts WHERE kind = 'contact' AND contact_id IS NOT NULL
    UNION ALL
    SELECT *, packet_sent_date FROM funnel_facts WHERE kind = 'opportunity' AND opportunity_id IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
               (SELECT channel FROM funnel_facts AS origin
                WHERE kind = 'opportunity' AND origin.opportunity_id = sale.opportunity_id AND channel IS NOT NULL
                ORDER BY created_date NULLS LAST, channel LIMIT 1) AS channel
           ),
           erp_order_date
    FROM funnel_facts AS sale
    WHERE kind = 'conversion' AND checkout_amount >= 1000 AND opportunity_id IS NOT NULL
)
SELECT fiscal_year, fiscal_month, channel,
       coalesce(sum(sessions) FILTER (kind = 'activity'), 0)::BIGINT AS sessions,
       count(DISTINCT contact_id) FILTER (kind = 'contact') AS leads,
       count(DISTINCT opportunity_id) FILTER (kind = 'opportunity') AS designed,
       count(DISTINCT opportunity_id) FILTER (kind = 'conversion') AS sold,
       sold / nullif(leads, 0) AS sold_per_lead
FROM counting
JOIN fiscal_calendar USING (fiscal_date)
GROUP BY fiscal_year, fiscal_month, channel
