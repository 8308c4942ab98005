WITH payments AS (SELECT sold_order_id AS card_order_id, unnest(cards) AS card FROM sold_orders)
SELECT checkout.* EXCLUDE (cards), card_order_id, card.card_token AS card_token, card.card_amount AS card_amount
FROM sold_orders AS checkout
LEFT JOIN (FROM payments WHERE card IS NOT NULL) ON card_order_id = sold_order_id
WHERE create_date >= DATE '2017-11-01'
