-- Expected result of churned_accounts_listing, stated in DuckDB SQL over the raw tables.
SELECT customer_id, metric_month, company_name, region, plan_name, mrr_before AS lost_mrr,
       months_since_signup, risk_score
FROM customer_monthly_metrics
WHERE churned_customer = 1
ORDER BY metric_month, lost_mrr DESC, customer_id
