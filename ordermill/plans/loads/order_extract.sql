SELECT order_id, user_id, order_status, order_total, po_number, order_number, order_group_id, comments,
       create_date, update_date, approver_number, home_delivery, release_date, erp_call, rma_claim
FROM web_orders
