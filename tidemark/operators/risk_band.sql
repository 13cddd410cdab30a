-- Expected result of risk_band, stated in DuckDB SQL over the raw tables.
SELECT customer_id, metric_month, risk_score, risk_band FROM customer_monthly_metrics
