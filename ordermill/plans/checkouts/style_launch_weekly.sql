WITH totalled AS (
    SELECT create_date::DATE AS fiscal_date, sold_order_id,
           style_id IN (SELECT range::VARCHAR FROM range(179, 199)) AS is_new,
           (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
            - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS total
    FROM sold_orders
), weekly AS (
    SELECT week_seq, count(sold_order_id) AS checkouts, count(*) FILTER (is_new) AS style_checkouts,
           coalesce(sum(total) FILTER (is_new), 0) AS style_revenue
    FROM fiscal_calendar
    LEFT JOIN totalled USING (fiscal_date)
    GROUP BY week_seq
)
SELECT week_seq, checkouts, style_checkouts, style_checkouts / nullif(checkouts, 0) AS style_share, style_revenue,
       sum(style_revenue) OVER (ORDER BY week_seq) AS running_revenue
FROM weekly
