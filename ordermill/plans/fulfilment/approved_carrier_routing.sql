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
      AND shipping_service_id IN (SELECT code_number FROM setup_codes WHERE kind = 'shipping_service')
), eligible AS (
    FROM cart_items JOIN buyers USING (user_id) JOIN approved USING (order_id) JOIN products USING (product_number)
    WHERE cart_item_status = 'AO'
)
SELECT order_id, cart_item_id, line.build_warehouse,
       if(address.default_mot = 'GRR' AND service.residential_service_code IS NOT NULL,
          service.residential_service_code, service.service_code) AS shipping_service_code,
       route.carrier_id AS shipping_carrier_id, route.carrier_name AS shipping_carrier_name
FROM (SELECT *, unnest(ship_tos) AS address FROM eligible) AS line
JOIN web_orders USING (order_id)
JOIN setup_codes AS service ON service.kind = 'shipping_service' AND service.code_number = shipping_service_id
JOIN setup_codes AS route
  ON route.kind = 'carrier_route' AND route.build_warehouse = line.build_warehouse
 AND route.service_code = service.service_code
