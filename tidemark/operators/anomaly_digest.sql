-- Expected result of anomaly_digest, stated in DuckDB SQL over the raw tables.
SELECT metric_month,
       strftime(metric_month, '%Y-%m-%d') || ': MRR growth ' || COALESCE(CAST(CAST(round_even(CAST(mrr_growth_pct AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'n/a')
       || '%, logo churn ' || COALESCE(CAST(CAST(round_even(CAST(logo_churn_rate_pct AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'n/a') || '%, NRR ' || COALESCE(CAST(CAST(round_even(CAST(net_revenue_retention_pct AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'n/a') || '%' AS message
FROM revenue_anomalies
UNION ALL
SELECT CAST(NULL AS DATE) AS metric_month,
       'No material revenue anomalies were flagged in the current series.' AS message
WHERE NOT EXISTS (SELECT 1 FROM revenue_anomalies)
