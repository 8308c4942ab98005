SELECT sold_order_id, order_type, order_name, checkout.customer_number, total_price, adjust_amount,
       shipping_surcharge, delivery_charge, discount_amount, create_date, user_name,
       account.customer_number AS user_customer_number,
       account.* EXCLUDE (customer_number, ship_to_numbers)
FROM sold_orders AS checkout
JOIN site_users AS login USING (user_id)
JOIN customer_accounts AS account ON account.customer_number = login.customer_number
WHERE create_date >= DATE '2017-12-31'
ORDER BY sold_order_id DESC
