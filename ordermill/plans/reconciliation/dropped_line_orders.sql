WITH totals AS (
    SELECT order_id, order_number, order_total AS web_total,
           (SELECT sum(extended_price::DECIMAL(30, 0) * 0.01) FROM cart_items WHERE document_number = web.order_number
           )::DECIMAL(38, 4) AS submitted_total,
           (SELECT sum(sales) FROM sales_details AS erp
            WHERE erp.order_number = web.order_number AND cancel_date IS NULL
           ) AS current_total
    FROM web_orders AS web
    WHERE order_number IS NOT NULL AND date_entered >= DATE '2017-11-15'
      AND order_status NOT IN ('D', 'O', 'Q', 'AN', 'AH', 'A1', 'A2')
)
SELECT *, if(web_total IS DISTINCT FROM submitted_total, 'submission', 'erp') AS stage,
       coalesce(current_total, 0) - coalesce(web_total, 0) AS difference
FROM totals
WHERE web_total IS DISTINCT FROM submitted_total OR web_total IS DISTINCT FROM current_total
