-- Expected result of ticket_mix_monthly, stated in DuckDB SQL over the raw tables.
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS metric_month, ticket_category, severity,
       COUNT(*) AS tickets,
       COUNT(*) FILTER (WHERE resolution_hours IS NULL) AS open_tickets,
       CAST(round_even((CAST((SUM(CAST(round(resolution_hours * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(resolution_hours) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 1) AS DOUBLE) AS avg_resolution_hours,
       COUNT(csat) AS csat_responses,
       CAST(round_even((CAST((SUM(CAST(round(csat * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(csat) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_csat
FROM support_tickets
GROUP BY ALL
