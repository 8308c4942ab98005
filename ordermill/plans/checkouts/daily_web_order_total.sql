SELECT create_date::DATE AS order_day,
       sum(total_price) + sum(adjust_amount) - sum(discount_amount) + sum(shipping_surcharge)
           + sum(delivery_charge) + sum(tax) - sum(total_coupon_discounted)
           + sum(special_promotion_value) AS web_order_daily_total
FROM sold_orders
WHERE create_date >= TIMESTAMP '2018-03-20 12:00:00'
GROUP BY order_day
ORDER BY order_day DESC
