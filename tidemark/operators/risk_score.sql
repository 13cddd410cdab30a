-- Expected result of risk_score, stated in DuckDB SQL over the raw tables.
SELECT customer_id, metric_month, risk_score FROM customer_monthly_metrics
