WITH new_styles AS (SELECT range::VARCHAR AS style FROM range(179, 199))
SELECT web.order_number AS erp_order_number, order_id AS wid_number, web.user_id, order_status, order_total,
       po_number, order_group_id, comments, approver_number, release_date, erp_call, rma_claim,
       cabinet_order_id, web.branch_number, customer_name, web.style_id, cabinet_count, cubic_total,
       web.sold_order_id, web.quote_id, opportunity_id, opportunity_name,
       extension_create_date AS order_entry_create_date, web.order_type, is_unassigned, weight,
       checkout.create_date AS web_sold_order_create_date,
       account.customer_number, account_manager, account_manager_name
FROM web_orders AS web
LEFT JOIN sold_orders AS checkout USING (sold_order_id)
LEFT JOIN customer_accounts AS account ON account.customer_number = checkout.customer_number
WHERE checkout.style_id IN (FROM new_styles)
   OR (web.style_id IN (SELECT 'STYLE' || style FROM new_styles) AND order_status <> 'D')
ORDER BY wid_number
