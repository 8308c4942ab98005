WITH today AS (
    FROM fiscal_calendar WHERE fiscal_date = DATE '2018-03-21'
), cells AS (
    SELECT designer_location, designer_name,
           nullif(count(*) FILTER (week_seq = 363), 0) AS pinned_week,
           nullif(count(*) FILTER (fiscal_year = 2017 AND fiscal_month = 12), 0) AS pinned_month,
           nullif(count(*) FILTER (fiscal_year = 2017), 0) AS pinned_year,
           nullif(count(*) FILTER (fiscal_date >= DATE '2017-12-10'), 0) AS pinned_since,
           nullif(count(*) FILTER (week_seq = (SELECT week_seq FROM today)), 0) AS this_week,
           nullif(count(*) FILTER (fiscal_year = (SELECT fiscal_year FROM today)
                                   AND fiscal_month = (SELECT fiscal_month FROM today)), 0) AS this_month,
           nullif(count(*) FILTER (fiscal_year = (SELECT fiscal_year FROM today)), 0) AS this_year,
           nullif(count(*) FILTER (fiscal_date >= DATE '2018-03-20'), 0) AS since_yesterday
    FROM sales_details
    JOIN customer_accounts USING (customer_number)
    JOIN fiscal_calendar ON fiscal_date = effective_date
    WHERE designer_location IS NOT NULL
      AND regexp_full_match(
          item, '0-((WTCD-|CT|UT|KB)(15|18|21|24)|WBT(15|18)|TO(18|21|24|27|30|33|36)|SBL-(30|33|36)|TBR-C|PWB-C)')
    GROUP BY designer_location, designer_name
)
SELECT *
FROM cells
WHERE coalesce(pinned_week, pinned_year, pinned_since, this_week, this_year, since_yesterday) IS NOT NULL
ORDER BY designer_location, designer_name NULLS LAST
LIMIT 500
