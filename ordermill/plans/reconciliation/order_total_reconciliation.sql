SELECT web.create_date AS web_order_cr_date, web.sold_order_id, order_id AS web_order_id,
       web.order_number AS erp_order_id, branch_number, web.order_type, order_total AS web_order_total,
       sample_order_id, order_status,
       checkout.create_date AS sold_order_cr_date, checkout.sold_order_id AS matched_sold_order_id,
       (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
       )::DECIMAL(38, 4) AS sold_order_total
FROM web_orders AS web
LEFT JOIN sold_orders AS checkout ON checkout.sold_order_id = web.sold_order_id
WHERE web.create_date >= DATE '2018-01-21' AND branch_number = 5200 AND web.order_type <> 'XX'
