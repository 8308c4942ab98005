WITH links(link, target) AS (
    VALUES ('cart_items.order_id', 'order'), ('cart_items.product_number', 'product'),
           ('web_orders.user_id', 'user'), ('web_orders.sold_order_id', 'checkout'),
           ('site_users.customer_number', 'customer'), ('sold_orders.customer_number', 'customer'),
           ('sales_details.customer_number', 'customer'), ('sales_details.web_order_number', 'order')
), uses(used_in, id) AS (
    SELECT 'cart_items.order_id', order_id FROM cart_items
    UNION ALL SELECT 'cart_items.product_number', product_number FROM cart_items
    UNION ALL SELECT 'web_orders.user_id', user_id FROM web_orders
    UNION ALL SELECT 'web_orders.sold_order_id', sold_order_id FROM web_orders
    UNION ALL SELECT 'site_users.customer_number', customer_number FROM site_users
    UNION ALL SELECT 'sold_orders.customer_number', customer_number FROM sold_orders
    UNION ALL SELECT 'sales_details.customer_number', customer_number FROM sales_details
    UNION ALL SELECT 'sales_details.web_order_number', web_order_number FROM sales_details
), known(known_as, known_id) AS (
    SELECT 'order', order_id FROM web_orders
    UNION ALL SELECT 'product', product_number FROM products
    UNION ALL SELECT 'user', user_id FROM site_users
    UNION ALL SELECT 'checkout', sold_order_id FROM sold_orders
    UNION ALL SELECT 'customer', customer_number FROM customer_accounts
)
SELECT link, count(used_in) AS row_count, count(used_in) - count(id) AS null_rows,
       count(id) - count(known_id) AS orphan_rows, count(DISTINCT id) - count(DISTINCT known_id) AS orphan_keys
FROM links
LEFT JOIN uses ON used_in = link
LEFT JOIN known ON known_as = target AND known_id = id
GROUP BY link
