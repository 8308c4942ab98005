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
), top_categories AS (
    SELECT product_number, category_code
    FROM (SELECT product_number, unnest(category_ids) AS code_number FROM products)
    JOIN setup_codes USING (code_number)
    WHERE kind = 'category' AND category_type_code = 'S3' AND parent_category_id = 0
), sequences AS (
    SELECT build_warehouse AS plant, sequence_value, sequence_number
    FROM setup_codes
    WHERE kind = 'item_sequence' AND sequence_type = 'WO'
), spread AS (
    SELECT line.*, segment, category_code, coalesce(own.sequence_number, fallback.sequence_number) AS item_sequence
    FROM (SELECT *, unnest(ship_tos) AS address FROM eligible) AS line
    LEFT JOIN (SELECT cart_item_id AS of_item, unnest(segments) AS segment FROM eligible)
      ON of_item = cart_item_id AND segment.prodcat = product_category
    LEFT JOIN top_categories USING (product_number)
    LEFT JOIN sequences AS own
      ON own.plant = build_warehouse
     AND own.sequence_value = CASE starts_with(product_code, 'BS') AND length(product_code) = 6
                                  WHEN true THEN 'BS item numbers' WHEN false THEN category_code END
    LEFT JOIN sequences AS fallback ON fallback.plant = build_warehouse AND fallback.sequence_value = 'all other items'
)
SELECT order_id, system_number, cart_item_id, segment.scfid AS scfid, category_code, item_sequence
FROM spread
ORDER BY ALL NULLS FIRST
LIMIT 10000
