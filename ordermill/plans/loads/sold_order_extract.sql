SELECT * EXCLUDE (cards) FROM sold_orders
