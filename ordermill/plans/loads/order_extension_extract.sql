SELECT cabinet_order_id, branch_number, customer_name, style_id, cabinet_count, cubic_total, sold_order_id,
       quote_id, opportunity_id, opportunity_name, extension_create_date AS create_date, guid, order_type,
       is_unassigned, weight, sample_order_id
FROM web_orders
WHERE cabinet_order_id IS NOT NULL
