WITH waits AS (
    SELECT date_trunc('month', create_date)::DATE AS quote_month, quote_type,
           (SELECT min(checkout.create_date)::DATE
            FROM sold_orders AS checkout
            WHERE checkout.quote_id = quote.order_id AND checkout.create_date >= quote.create_date
           ) - create_date::DATE AS wait
    FROM quote_headers AS quote
    WHERE create_date IS NOT NULL
)
SELECT quote_month, quote_type, count(*) AS quotes, count(wait) AS converted,
       count(wait) / count(*) AS conversion_rate, median(wait)::DOUBLE AS median_days
FROM waits
GROUP BY quote_month, quote_type
