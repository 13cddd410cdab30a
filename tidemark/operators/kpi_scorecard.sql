-- Expected result of kpi_scorecard, stated in DuckDB SQL over the raw tables.
SELECT metric_month, active_customers, active_change, mrr, mrr_growth_pct, arpa,
       net_revenue_retention_pct, logo_churn_rate_pct
FROM (
    SELECT *, CAST(active_customers - LAG(active_customers) OVER (ORDER BY metric_month) AS BIGINT) AS active_change
    FROM monthly_kpis
)
ORDER BY metric_month DESC
LIMIT 1
