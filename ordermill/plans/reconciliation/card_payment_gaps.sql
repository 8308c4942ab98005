WITH payments AS (
    SELECT sold_order_id, card, count(*) AS times
    FROM (SELECT sold_order_id, unnest(cards) AS card FROM sold_orders)
    WHERE card IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT sold_order_id, create_date, sum(times)::INT AS payments,
           list_sum([0, total_price, adjust_amount, -discount_amount, shipping_surcharge, delivery_charge, tax,
                     -total_coupon_discounted, special_promotion_value]) AS sold_order_total,
           coalesce(sum(times * card.card_amount), 0) AS card_total,
           coalesce(sum(card.card_amount), 0) AS without_repeats
    FROM sold_orders
    JOIN payments USING (sold_order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (without_repeats), card_total - sold_order_total AS gap,
       CASE WHEN abs(without_repeats - sold_order_total) <= 0.01 THEN 'repeated_payment'
            WHEN gap > 0 THEN 'overpaid'
            ELSE 'underpaid'
       END AS finding
FROM compared
WHERE abs(gap) > 0.01
