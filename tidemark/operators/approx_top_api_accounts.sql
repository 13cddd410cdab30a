-- Expected result of approx_top_api_accounts, stated in DuckDB SQL over the raw tables.
SELECT metric_month, CAST(rnk AS INTEGER) AS rank, customer_id, CAST(calls AS DOUBLE) AS api_calls_estimate
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY metric_month ORDER BY calls DESC, customer_id) AS rnk
    FROM (
        SELECT CAST(date_trunc('month', usage_date) AS DATE) AS metric_month, customer_id, SUM(api_calls) AS calls
        FROM daily_product_usage
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    )
)
WHERE rnk <= 10
