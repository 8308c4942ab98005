SELECT branch, order_number, line_number, is_open, order_status_code, sales, sales_shippable, comm_cost, cost,
       original_cost, discount, item, item_desc, item_desc2, quantity, ship_date, promise_date, request_date,
       order_date, invoice_date, customer_number, customer_name, ship_to, sales_rep, sales_rep_name, warehouse,
       erp_order_type, last_status_code, line_type, term, ship_number, serial_number, customer_po, cancel_date,
       unit_volume, unit_volume_of_measure, delivery_date, work_order_type, work_order_number, wo_finish,
       wo_species, wo_style, web_order_number
FROM sales_details
WHERE is_open = 1 AND branch IN (5000, 5200) AND request_date >= DATE '2018-03-01' AND NOT starts_with(item, 'SV')
