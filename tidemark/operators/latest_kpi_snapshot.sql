-- Expected result of latest_kpi_snapshot, stated in DuckDB SQL over the raw tables.
SELECT metric_month, active_customers, mrr, arpa, logo_churn_rate_pct, net_revenue_retention_pct
FROM monthly_kpis ORDER BY metric_month DESC LIMIT 6
