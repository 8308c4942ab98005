SELECT fiscal_year, fiscal_month, 'sessions' AS measure, sum(sessions)::BIGINT AS total
FROM funnel_facts JOIN fiscal_calendar ON fiscal_date = activity_date
WHERE kind = 'activity' AND sessions IS NOT NULL
GROUP BY fiscal_year, fiscal_month
UNION ALL
SELECT fiscal_year, fiscal_month, 'leads', count(DISTINCT contact_id)
FROM funnel_facts JOIN fiscal_calendar ON fiscal_date = created_date
WHERE kind = 'contact' AND contact_id IS NOT NULL
GROUP BY fiscal_year, fiscal_month
UNION ALL
SELECT fiscal_year, fiscal_month, 'designed', count(DISTINCT opportunity_id)
FROM funnel_facts JOIN fiscal_calendar ON fiscal_date = packet_sent_date
WHERE kind = 'opportunity' AND opportunity_id IS NOT NULL
GROUP BY fiscal_year, fiscal_month
UNION ALL
SELECT fiscal_year, fiscal_month, 'sold', count(DISTINCT opportunity_id)
FROM funnel_facts JOIN fiscal_calendar ON fiscal_date = erp_order_date
WHERE kind = 'conversion' AND checkout_amount >= 1000 AND opportunity_id IS NOT NULL
GROUP BY fiscal_year, fiscal_month
