-- Expected result of monthly_plan_mix, stated in DuckDB SQL over the raw tables.
SELECT metric_month, plan_name, COUNT(*) AS active_customers,
       CAST(round(SUM(ending_mrr), 2) AS DECIMAL(18,2)) AS mrr
FROM customer_monthly_metrics
WHERE active_customer = 1
GROUP BY metric_month, plan_name
