WITH totalled AS (
    SELECT *,
           (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
            - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS total
    FROM sold_orders
)
SELECT create_date::DATE AS order_day,
       count(*) AS checkouts,
       count(*) - count(total) AS incomplete,
       sum(total) AS total_of_rows,
       sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
           + sum(delivery_charge) + sum(tax) - sum(total_coupon_discounted)
           + sum(special_promotion_value) AS total_of_sums,
       sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
           + sum(delivery_charge) + sum(tax) AS six_term_total
FROM totalled
GROUP BY order_day
