-- Expected result of risk_band_transitions, stated in DuckDB SQL over the raw tables.
SELECT b.metric_month, a.risk_band AS from_band, b.risk_band AS to_band, COUNT(*) AS customers
FROM customer_monthly_metrics b
JOIN customer_monthly_metrics a
  ON a.customer_id = b.customer_id AND CAST(a.metric_month + INTERVAL 1 MONTH AS DATE) = b.metric_month
GROUP BY b.metric_month, a.risk_band, b.risk_band
