SELECT order_id, order_number, cart_item_id, product_number, quantity, cart_item_status, system_number,
       cart_items.create_date, work_order_type, product_code, model_number, description
FROM cart_items
JOIN products USING (product_number)
JOIN web_orders USING (order_id)
WHERE order_number IS NOT NULL AND cart_item_status <> 'D' AND order_status <> 'D'
  AND NOT starts_with(product_code, '0-')
