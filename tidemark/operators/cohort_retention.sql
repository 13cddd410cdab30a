-- Expected result of cohort_retention, stated in DuckDB SQL over the raw tables.
SELECT signup_month, months_since_signup, retained_customers, cohort_size,
       CASE WHEN cohort_size IS NULL THEN NULL
            ELSE CAST(round_even((CAST(((CAST(retained_customers AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST(cohort_size AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS retention_rate_pct
FROM (
    SELECT *, MAX(CASE WHEN months_since_signup = 0 THEN retained_customers END)
                  OVER (PARTITION BY signup_month) AS cohort_size
    FROM (
        SELECT signup_month, months_since_signup, COUNT(DISTINCT customer_id) AS retained_customers
        FROM customer_monthly_metrics
        WHERE active_customer = 1 AND signup_month IS NOT NULL
        GROUP BY signup_month, months_since_signup
    )
)
