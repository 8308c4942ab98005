SELECT cart_item_id, order_id, quantity, quoted_price,
       CASE WHEN cart_item_status IS DISTINCT FROM 'AO' THEN 'line_status'
            WHEN NOT EXISTS (FROM products WHERE product_number = item.product_number) THEN 'no_product'
            WHEN login.user_id IS NULL THEN 'no_user'
            WHEN account.customer_number IS NULL THEN 'no_customer'
            WHEN EXISTS (FROM setup_codes WHERE kind = 'site' AND base_customer_number = account.customer_number)
                THEN 'site_customer'
            WHEN NOT EXISTS (FROM setup_codes WHERE kind = 'branch' AND code_number = account.branch_number)
                THEN 'no_branch'
            WHEN list_min(ship_to_numbers) IS NULL THEN 'no_ship_to'
            WHEN NOT EXISTS (FROM unnest(addresses) AS listed(address) WHERE address.address_is_ship_to = 1)
                THEN 'no_address'
            WHEN NOT EXISTS (FROM setup_codes WHERE kind = 'shipping_option' AND code_number = shipping_service_id)
                THEN 'no_shipping_option'
       END AS reason
FROM cart_items AS item
JOIN web_orders USING (order_id)
LEFT JOIN site_users AS login ON login.user_id = item.user_id
LEFT JOIN customer_accounts AS account ON account.customer_number = login.customer_number
WHERE order_status = 'AO' AND cart_item_status IS DISTINCT FROM 'D' AND reason IS NOT NULL
