SELECT order_number, order_id, update_date, order_total, order_status, cabinet_order_id, branch_number,
       cabinet_count, extension_create_date, order_type
FROM web_orders
WHERE order_status = 'OO' AND update_date >= TIMESTAMP '2018-03-20 12:00:00'
