SELECT * EXCLUDE (cards)
FROM sold_orders
WHERE create_date BETWEEN TIMESTAMP '2017-12-31' AND TIMESTAMP '2018-01-31' AND payment_option <> 'By Phone'
