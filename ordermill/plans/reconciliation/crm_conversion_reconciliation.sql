WITH web AS (
    SELECT opportunity_id, create_date::DATE AS checkout_day, count(*) AS conversions,
           sum(list_sum([total_price, adjust_amount, -discount_amount, shipping_surcharge, delivery_charge, tax,
                         -total_coupon_discounted, special_promotion_value])) AS amount
    FROM (SELECT DISTINCT opportunity_id, sold_order_id FROM web_orders WHERE opportunity_id IS NOT NULL)
    JOIN sold_orders USING (sold_order_id)
    GROUP BY ALL
), crm AS (
    SELECT opportunity_id, sold_order_date AS checkout_day, count(*) AS conversions, sum(checkout_amount) AS amount
    FROM (
        SELECT DISTINCT opportunity_id, sold_order_date, checkout_amount, erp_order_date
        FROM funnel_facts
        WHERE kind = 'conversion' AND opportunity_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT coalesce(web.opportunity_id, crm.opportunity_id) AS opportunity_id,
       coalesce(web.checkout_day, crm.checkout_day) AS checkout_day,
       coalesce(web.conversions, 0) AS web_conversions, coalesce(crm.conversions, 0) AS crm_conversions,
       coalesce(web.amount, 0)::DECIMAL(38, 4) AS web_amount, coalesce(crm.amount, 0)::DECIMAL(38, 4) AS crm_amount,
       web_amount - crm_amount AS gap,
       CASE WHEN crm_conversions = 0 THEN 'not_in_crm'
            WHEN web_conversions = 0 THEN 'not_on_web'
            WHEN web_conversions <> crm_conversions THEN 'count_differs'
            WHEN gap <> 0 THEN 'amount_differs'
            ELSE 'equal' END AS outcome
FROM web
FULL JOIN crm ON web.opportunity_id = crm.opportunity_id AND web.checkout_day IS NOT DISTINCT FROM crm.checkout_day
