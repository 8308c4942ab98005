SELECT 'Web' AS source, line.id AS id, order_id, line.line_number AS line_number, line.sku AS sku,
       NULL::VARCHAR AS style, NULL::VARCHAR AS finish, line.part_category AS part_category,
       line.quantity AS quantity, line.price AS price, line.create_date AS create_date,
       header.create_date AS header_create_date, update_date, order_id AS header_order_id,
       * EXCLUDE (order_id, create_date, update_date, details, line)
FROM (SELECT *, unnest(details) AS line FROM sample_orders) AS header
WHERE header.create_date >= DATE '2018-02-16' AND header.create_date < TIMESTAMP '2018-03-20 12:00:00'
  AND NOT starts_with(line.sku, '99-SDR')
