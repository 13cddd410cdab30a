-- Expected result of kpi_trends, stated in DuckDB SQL over the raw tables.
SELECT metric_month, mrr, collected_revenue, net_revenue_retention_pct, logo_churn_rate_pct
FROM monthly_kpis ORDER BY metric_month
