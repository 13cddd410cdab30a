-- Expected result of usage_trend, stated in DuckDB SQL over the raw tables.
SELECT customer_id, metric_month, active_users_avg, active_users_peak, api_calls_total,
       workflow_runs_total, feature_adoption_avg,
       CASE WHEN active_users_avg IS NULL OR trailing_mean IS NULL OR trailing_mean = 0 THEN NULL
            ELSE round_even(active_users_avg / trailing_mean, 3) END AS usage_ratio_vs_trailing_3m
FROM (
    SELECT *, AVG(active_users_avg) OVER (
        PARTITION BY customer_id ORDER BY metric_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_mean
    FROM monthly_usage
)
