SELECT order_number, web_orders.order_id, date_entered,
       sum(extended_price::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 4) AS submitted_total
FROM web_orders
JOIN cart_items ON document_number = order_number
WHERE date_entered >= DATE '2017-11-15'
GROUP BY ALL
