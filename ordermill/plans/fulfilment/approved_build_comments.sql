WITH buyers AS (
    SELECT user_id
    FROM site_users
    JOIN customer_accounts USING (customer_number)
    WHERE list_min(ship_to_numbers) IS NOT NULL
      AND branch_number IN (SELECT code_number FROM setup_codes WHERE kind = 'branch')
      AND NOT EXISTS (FROM setup_codes WHERE kind = 'site' AND base_customer_number = customer_number)
), approved AS (
    SELECT order_id, [address FOR address IN addresses IF address.address_is_ship_to = 1] AS ship_tos
    FROM web_orders
    WHERE order_status = 'AO'
      AND shipping_service_id IN (SELECT code_number FROM setup_codes WHERE kind = 'shipping_option')
), eligible AS (
    FROM cart_items JOIN buyers USING (user_id) JOIN approved USING (order_id) JOIN products USING (product_number)
    WHERE cart_item_status = 'AO'
)
SELECT cart_item_id, order_id,
       CASE WHEN order_sort IS NULL THEN build_comments
            WHEN order_sort % 1000 <> 0 THEN NULL
            WHEN product_code IN ('SV0252', 'SV0253') THEN NULL
            WHEN product_code IN (SELECT product_code FROM setup_codes WHERE kind = 'shipping_option') THEN NULL
            ELSE build_comments
       END AS build_comments
FROM eligible
JOIN web_orders USING (order_id)
WHERE len(ship_tos) > 0
