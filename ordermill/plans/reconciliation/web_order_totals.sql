SELECT order_number, order_id, update_date, order_total, order_status
FROM web_orders
WHERE update_date >= DATE '2017-11-20' AND order_status NOT IN ('D', 'O', 'Q', 'AN', 'AH', 'A1', 'A2')
