-- Expected result of executive_summary, stated in DuckDB SQL over the raw tables.
SELECT k.metric_month, k.active_customers, k.mrr, k.arpa, k.net_revenue_retention_pct,
       k.logo_churn_rate_pct, k.avg_csat,
       r.region AS top_region, r.mrr AS top_region_mrr, p.plan_name AS top_plan, p.mrr AS top_plan_mrr
FROM (SELECT * FROM monthly_kpis ORDER BY metric_month DESC LIMIT 1) k
LEFT JOIN top_region r ON TRUE
LEFT JOIN top_plan p ON TRUE
