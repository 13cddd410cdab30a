-- Expected result of subscription_months, stated in DuckDB SQL over the raw tables.
SELECT customer_id, CAST(m AS DATE) AS metric_month,
       CAST(datediff('month', date_trunc('month', signup_date), m) AS INTEGER) AS month_index
FROM (
    SELECT customer_id, signup_date,
           unnest(generate_series(date_trunc('month', signup_date),
                                  date_trunc('month', COALESCE(end_date, DATE '2026-06-30')),
                                  INTERVAL 1 MONTH)) AS m
    FROM subscriptions
    WHERE signup_date IS NOT NULL
)
