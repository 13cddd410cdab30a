-- Expected result of monthly_tickets, stated in DuckDB SQL over the raw tables.
SELECT customer_id,
       CAST(date_trunc('month', opened_at) AS DATE) AS metric_month,
       COUNT(ticket_id) AS ticket_count,
       COUNT(*) FILTER (WHERE severity IN ('high', 'critical')) AS high_priority_tickets,
       CAST(round_even((CAST((SUM(CAST(round(resolution_hours * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(resolution_hours) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 1) AS DOUBLE) AS avg_resolution_hours,
       CAST(round_even((CAST((SUM(CAST(round(csat * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(csat) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_csat
FROM support_tickets
WHERE customer_id IS NOT NULL AND opened_at IS NOT NULL
GROUP BY customer_id, CAST(date_trunc('month', opened_at) AS DATE)
