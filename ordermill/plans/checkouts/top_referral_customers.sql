WITH totalled AS (
    SELECT fiscal_year, customer_number, account_manager,
           (total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
            - total_coupon_discounted + special_promotion_value)::DECIMAL(38, 4) AS total
    FROM sold_orders
    JOIN customer_accounts USING (customer_number)
    JOIN fiscal_calendar ON fiscal_date = create_date::DATE
    WHERE customer_type = 'PRO' AND create_date >= DATE '2016-01-03'
), yearly AS (
    SELECT * EXCLUDE (total), count(*) AS checkouts, coalesce(sum(total), 0) AS revenue FROM totalled GROUP BY ALL
)
SELECT fiscal_year, customer_number,
       (row_number() OVER (PARTITION BY fiscal_year ORDER BY revenue DESC, customer_number))::INT AS revenue_rank,
       account_manager, checkouts, revenue
FROM yearly
QUALIFY revenue_rank <= 100
