WITH amounts AS (
    SELECT sold_order_id, coalesce(order_total, 0) AS web FROM web_orders WHERE sold_order_id IS NOT NULL
    UNION ALL BY NAME
    SELECT sold_order_id, date_trunc('month', create_date)::DATE AS checkout_month,
           list_sum([0, total_price, adjust_amount, -discount_amount, shipping_surcharge, delivery_charge,
                     tax]) AS sold,
           list_sum([0, special_promotion_value, -total_coupon_discounted]) AS incentives
    FROM sold_orders
), cases AS (
    SELECT max(checkout_month) AS checkout_month, sum(web) AS web, sum(sold) AS sold, sum(incentives) AS incentives
    FROM amounts
    GROUP BY sold_order_id
)
SELECT checkout_month,
       CASE WHEN sold IS NULL THEN 'no_checkout'
            WHEN web IS NULL THEN 'not_entered'
            WHEN web = sold THEN 'equal'
            WHEN web - sold = incentives THEN 'coupon_or_promotion'
            ELSE 'other'
       END AS cause,
       count(*) AS cases, coalesce(sum(web), 0) AS web_total, coalesce(sum(sold), 0) AS sold_total,
       web_total - sold_total AS gap
FROM cases
GROUP BY checkout_month, cause
