SELECT * EXCLUDE (addresses)
FROM web_orders
WHERE style_id IN (SELECT 'STYLE' || range FROM range(179, 199))
ORDER BY order_id
