WITH carts AS (
    SELECT user_id, 'order' AS source, sold_order_id AS quote_id, NULL AS quote_type,
           MAP {'website': 'order', '2020': '2020order'}[order_type] AS cart_type,
           order_name AS quote_name, total_price, create_date
    FROM sold_orders
    UNION ALL
    SELECT user_id, 'quote', order_id, quote_type, MAP {'SQ': 'quote', '2020SQ': '2020quote'}[quote_type],
           quote_name, total_price, create_date
    FROM quote_headers
)
SELECT user_id AS login_user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY create_date DESC NULLS LAST, source, quote_id DESC, quote_type
       ) AS history_position,
       source, quote_id, cart_type, quote_name, total_price AS item_total, create_date
FROM carts
WHERE user_id IS NOT NULL
