-- Expected result of segment_history, stated in DuckDB SQL over the raw tables.
SELECT metric_month, plan_name, region, COUNT(DISTINCT customer_id) AS active_customers,
           CAST(round_even(COALESCE(SUM(ending_mrr), 0), 2) AS DECIMAL(18,2)) AS mrr,
           CAST(round_even((CAST((SUM(CAST(round(active_users_avg * 1000000000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(active_users_avg) * 1000000000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_active_users,
           CAST(round_even((CAST((SUM(CAST(round(avg_csat * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(avg_csat) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_csat,
           CAST(round_even((CAST((SUM(CAST(round(ticket_count * 1) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(ticket_count) * 1::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_ticket_count,
           COUNT(*) FILTER (WHERE risk_band = 'high') AS high_risk_customers
FROM customer_monthly_metrics
WHERE plan_name IS NOT NULL AND region IS NOT NULL
GROUP BY metric_month, plan_name, region
