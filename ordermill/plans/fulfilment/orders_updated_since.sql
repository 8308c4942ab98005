SELECT order_number, order_id, update_date, order_total, order_status
FROM web_orders
WHERE order_status = 'OO' AND update_date >= TIMESTAMP '2018-03-21 12:00:00'
