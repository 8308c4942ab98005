SELECT sold_order_id, order_type, order_number, order_name, customer_number, user_id, create_date,
       (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
        - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS sold_order_total
FROM sold_orders
WHERE style_id IN (SELECT range::VARCHAR FROM range(179, 199))
