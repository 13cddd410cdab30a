-- Expected result of regional_health_summary, stated in DuckDB SQL over the raw tables.
SELECT metric_month, region,
       CAST(round(SUM(ending_mrr), 2) AS DECIMAL(18,2)) AS mrr,
       CAST(round((CAST((SUM(CAST(round(avg_csat * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(avg_csat) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_csat,
       CAST(round((CAST((SUM(CAST(round(risk_score * 1) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(risk_score) * 1::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_risk_score,
       COUNT(*) FILTER (WHERE risk_band = 'high') AS high_risk_accounts
FROM customer_monthly_metrics
GROUP BY metric_month, region
