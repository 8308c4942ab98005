SELECT sold_order_id, order_name, customer_number, user_id, create_date,
       (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
        - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS sold_order_total,
       account_manager, account_manager_name
FROM sold_orders
JOIN customer_accounts USING (customer_number)
WHERE customer_type = 'PRO'
