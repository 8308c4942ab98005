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
SELECT order_id AS oid, system_number AS sysno, printf('000%02d', account.branch_number) AS branch_number,
       card_number, spread.create_date AS cart_item_create_date, cart_item_id, cart_item_status, comments,
       shipping_comments, build_comments, customer_number, csc, expiration_date,
       if(product_category = 'UNK', 1, segment.forwo) AS forwo,
       is_blind_shipment, is_partial_shipment_allowed, is_bid_sale,
       coalesce(
           customer_ship_to_number,
           if(list_contains(ship_to_numbers, customer_number), customer_number, list_min(ship_to_numbers))
       ) AS customer_ship_to_number,
       segment.itemdesc AS itemdesc, coalesce(elite_style, multi_option) AS multi_option,
       segment.notreqd AS notreqd, web.create_date AS order_create_date, order_freight, order_freight_cost,
       order_id, order_number, order_status, order_tax, order_total, is_taxable,
       segment.partmarkup AS partmarkup, payment_method, po_number, product_category, product_number, quantity,
       original_quantity, quoted_price, reference_id, segment.scfid AS scfid,
       if(selected = 1, segment.segno, NULL) AS segno, shipping_service_id,
       shipping.service_code AS shipping_service_code, shipping.carrier_id AS shipping_carrier_id,
       shipping.carrier_name AS shipping_carrier_name, system_number, system_revision, segment.udc AS udc,
       segment.udcval AS udcval, update_date, spread.user_id,
       repeat(' ', 8) || spread.build_warehouse AS build_warehouse, repeat(' ', 8) || branch.warehouse AS warehouse,
       spread.category_code, item_sequence,
       (SELECT string_agg(step.text, '; ' ORDER BY step.seq NULLS LAST, step.text)
        FROM unnest(instructions) AS listed(step)
       ) AS configuration_instructions,
       is_credit_restricted, approver_number, if(order_sort > 0, order_sort, -1) AS order_sort,
       estimated_shipping_date, work_order_type, release_date, erp_call, rma_claim, send_ack_flag,
       first_name || ' ' || last_name AS rdwho, phone_number[1:3] AS phone_prefix, phone_number[4:23] AS phone,
       routing_op_seq
FROM spread
JOIN web_orders AS web USING (order_id)
JOIN site_users AS login ON login.user_id = spread.user_id
JOIN customer_accounts AS account USING (customer_number)
JOIN setup_codes AS branch ON branch.kind = 'branch' AND branch.code_number = account.branch_number
JOIN setup_codes AS shipping ON shipping.kind = 'shipping_option' AND shipping.code_number = shipping_service_id
