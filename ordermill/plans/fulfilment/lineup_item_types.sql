SELECT order_id AS web_order_id, order_number AS erp_order_id, quantity, cart_item_status, system_number,
       work_order_type, model_number, description, item_types
FROM cart_items
JOIN products USING (product_number)
JOIN web_orders USING (order_id)
JOIN (VALUES (true, true, 'parentline'), (false, false, 'accessory'), (false, true, 'other')
     ) AS roles(in_system, is_built, item_types)
  ON in_system = (system_number IS NOT NULL) AND is_built = (work_order_type IS NOT NULL)
WHERE order_number IS NOT NULL AND cart_item_status <> 'D' AND order_status <> 'D'
  AND NOT starts_with(product_code, 'SV0')
