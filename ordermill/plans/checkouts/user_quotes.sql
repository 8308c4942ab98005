SELECT 'T1' AS transaction_id, freight_cost AS freight, csr, acd, customer_number, adjust_amount,
       order_id AS quote_id, user_id AS login_user_id, quote_name, total_price AS item_total, style_id,
       multiplier AS promotion_discount,
       MAP {'SQ': 'quote', '2020SQ': '2020quote'}[quote_type] AS cart_type,
       create_date, update_date, coalesce(special_promotion_value, 0) AS special_promotion
FROM quote_headers
WHERE user_id IS NOT NULL
ORDER BY user_id, order_id, quote_type
