WITH logins AS (
    SELECT user_id,
           translate(trim(user_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person
    FROM site_users
), checkouts AS (
    SELECT person, sold_order_id, create_date AS sold_create_date, total_price
    FROM sold_orders
    JOIN logins USING (user_id)
    WHERE person <> ''
)
SELECT order_id AS sample_order_id, sold_order_id, sold_create_date, checkouts.total_price
FROM sample_orders
LEFT JOIN checkouts
  ON person = translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
 AND sold_create_date BETWEEN create_date AND create_date + INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sold_create_date, sold_order_id) = 1
