SELECT checkout.sold_order_id, order_id, checkout.create_date AS sold_create_date,
       web.create_date AS order_create_date, order_total, if(order_id IS NULL, 'not_entered', 'entered') AS outcome
FROM sold_orders AS checkout
LEFT JOIN web_orders AS web
  ON web.sold_order_id = checkout.sold_order_id
 AND web.create_date BETWEEN checkout.create_date AND checkout.create_date + INTERVAL 24 HOUR
WHERE checkout.create_date IS NOT NULL
