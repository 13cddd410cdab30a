-- Expected result of monthly_usage, stated in DuckDB SQL over the raw tables.
SELECT customer_id,
       CAST(date_trunc('month', usage_date) AS DATE) AS metric_month,
       CAST(SUM(active_users) AS DOUBLE) / NULLIF(COUNT(active_users), 0) AS active_users_avg,
       MAX(active_users) AS active_users_peak,
       CAST(COALESCE(SUM(api_calls), 0) AS BIGINT) AS api_calls_total,
       CAST(COALESCE(SUM(workflow_runs), 0) AS BIGINT) AS workflow_runs_total,
       CAST(SUM(CAST(round(feature_adoption_score * 1000000) AS HUGEINT)) AS DOUBLE)
           / NULLIF(COUNT(feature_adoption_score) * 1000000.0, 0) AS feature_adoption_avg
FROM daily_product_usage
WHERE customer_id IS NOT NULL AND usage_date IS NOT NULL
GROUP BY customer_id, CAST(date_trunc('month', usage_date) AS DATE)
