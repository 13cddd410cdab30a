-- Expected result of latest_customer_snapshot, stated in DuckDB SQL over the raw tables.
SELECT customer_id, company_name, region, plan_name, ending_mrr, active_users_avg, ticket_count,
       payment_failures, risk_score, risk_band
FROM customer_monthly_metrics
WHERE metric_month = (SELECT MAX(metric_month) FROM customer_monthly_metrics)
ORDER BY risk_score DESC, ending_mrr DESC, customer_id
