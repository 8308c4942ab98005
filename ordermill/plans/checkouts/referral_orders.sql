SELECT sold_order_id, quote_id, order_type, order_name, customer_number, user_id, create_date, style_id,
       (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
        - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS sold_order_total
FROM sold_orders
WHERE create_date >= DATE '2016-01-03'
  AND customer_number IN (SELECT customer_number FROM customer_accounts WHERE customer_type = 'PRO')
ORDER BY create_date, sold_order_id
