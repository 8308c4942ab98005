SELECT 'T1' AS transaction_id, shipping_surcharge AS freight, csr, acd, customer_number, adjust_amount,
       sold_order_id AS quote_id, user_id AS login_user_id, order_name AS quote_name,
       total_price AS item_total, style_id, discount AS promotion_discount,
       MAP {'website': 'order', '2020': '2020order'}[order_type] AS cart_type,
       create_date, update_date, delivery_charge, tax,
       coalesce(total_price_discounted, 0) AS item_total_discounted,
       coalesce(adjust_amount_discounted, 0) AS adjust_amount_discounted,
       coalesce(special_promotion_value, 0) AS special_promotion,
       coalesce(total_coupon_discounted, 0) AS coupon_discounted
FROM sold_orders
WHERE user_id IS NOT NULL
ORDER BY user_id, sold_order_id
