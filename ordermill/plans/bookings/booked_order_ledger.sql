WITH cancelled_later AS (
    FROM sales_details WHERE cancel_date <> order_date
), entries AS (
    FROM sales_details WHERE cancel_date IS NULL
    UNION ALL
    FROM cancelled_later
    UNION ALL
    SELECT * REPLACE (cancel_date AS order_date, -sales AS sales, -comm_cost AS comm_cost, -cost AS cost,
                      -original_cost AS original_cost, -quantity AS quantity)
    FROM cancelled_later
)
SELECT DISTINCT order_date, branch, order_number, line_number, is_open, order_status_code, last_status_code,
       sales, comm_cost, cost, original_cost, item, item_desc, item_desc2, quantity, credit_hold,
       shipping_method, ship_date, promise_date, request_date, invoice_date, customer_number, customer_name,
       ship_to, sales_rep, sales_rep_name, warehouse, counts_for_revenue, order_method, erp_order_type,
       line_type, term, hold_code, transaction_originator, promised_dlvy_date, schd_pick_date, customer_po,
       kit_item_number, kit_component_number, bid, unit_volume, original_order_number,
       unit_volume_of_measure, delivery_date
FROM entries
