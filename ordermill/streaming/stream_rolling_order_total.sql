WITH placed AS (
    SELECT date_trunc('hour', create_date) - to_hours(unnest(range(24))) AS window_start,
           (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
            - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS total
    FROM sold_orders
    WHERE create_date IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS checkouts,
       coalesce(sum(total), 0) AS revenue
FROM placed
GROUP BY window_start
