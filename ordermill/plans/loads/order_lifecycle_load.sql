WITH live AS (
    SELECT web_order_number,
           CASE WHEN count(ship_date) = count(*) THEN max(ship_date) END AS shipped_at,
           CASE WHEN count(invoice_date) = count(*) THEN max(invoice_date) END AS invoiced_at,
           CASE WHEN count(delivery_date) = count(*) THEN max(delivery_date) END AS delivered_at
    FROM sales_details
    WHERE cancel_date IS NULL
    GROUP BY web_order_number
)
SELECT o.order_id, o.order_status,
       (SELECT min(create_date) FROM sample_orders s WHERE s.order_id = o.sample_order_id) AS sampled_at,
       (SELECT min(create_date) FROM quote_headers q WHERE q.order_id = o.quote_id) AS quoted_at,
       (SELECT min(create_date) FROM sold_orders c WHERE c.sold_order_id = o.sold_order_id) AS checked_out_at,
       o.create_date AS entered_at, o.date_entered AS submitted_at,
       (SELECT min(order_date) FROM sales_details d WHERE d.web_order_number = o.order_id) AS booked_at,
       shipped_at, invoiced_at, delivered_at,
       CASE WHEN NOT EXISTS (FROM sales_details d WHERE d.web_order_number = o.order_id) THEN 'not_booked'
            WHEN live.web_order_number IS NULL THEN 'cancelled'
            WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN invoiced_at IS NOT NULL THEN 'invoiced'
            WHEN shipped_at IS NOT NULL THEN 'shipped'
            ELSE 'open' END AS stage,
       (delivered_at::DATE - o.create_date::DATE)::INT AS days_to_deliver
FROM web_orders o
LEFT JOIN live ON live.web_order_number = o.order_id
