-- Expected result of workspace_usage_rollup, stated in DuckDB SQL over the raw tables.
SELECT customer_id, workspace_id, CAST(date_trunc('month', usage_date) AS DATE) AS metric_month,
       COUNT(*) AS row_count, COUNT(DISTINCT usage_date) AS active_days,
       MAX(active_users) AS active_users_peak,
       CAST(SUM(active_users) AS DOUBLE) / NULLIF(COUNT(active_users), 0) AS active_users_avg,
       CAST(COALESCE(SUM(api_calls), 0) AS BIGINT) AS api_calls_total
FROM daily_product_usage
WHERE customer_id IS NOT NULL
GROUP BY ALL
