-- Expected result of churn_risk_watchlist, stated in DuckDB SQL over the raw tables.
SELECT customer_id, company_name, region, plan_name, ending_mrr, risk_score, risk_band,
       usage_ratio_vs_trailing_3m, payment_failures, high_priority_tickets, avg_csat
FROM customer_monthly_metrics
WHERE metric_month = (SELECT MAX(metric_month) FROM customer_monthly_metrics)
ORDER BY risk_score DESC, ending_mrr DESC, customer_id
LIMIT 20
