-- Expected result of anomaly_listing, stated in DuckDB SQL over the raw tables.
SELECT strftime(metric_month, '%Y-%m') AS month_label, mrr, mrr_growth_pct, logo_churn_rate_pct,
       net_revenue_retention_pct, growth_z_score, flagged
FROM revenue_anomalies ORDER BY month_label
