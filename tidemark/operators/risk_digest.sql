-- Expected result of risk_digest, stated in DuckDB SQL over the raw tables.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY risk_score DESC, ending_mrr DESC, customer_id) AS INTEGER) AS rank,
       COALESCE(CAST(customer_id AS VARCHAR), '') || ' | ' || COALESCE(CAST(company_name AS VARCHAR), '') || ' | plan=' || COALESCE(CAST(plan_name AS VARCHAR), '')
       || ' | region=' || COALESCE(CAST(region AS VARCHAR), '') || ' | risk=' || COALESCE(CAST(risk_score AS VARCHAR), '') || ' (' || COALESCE(CAST(risk_band AS VARCHAR), '') || ')'
       || ' | payment_failures=' || COALESCE(CAST(payment_failures AS VARCHAR), '')
       || ' | high_priority_tickets=' || COALESCE(CAST(high_priority_tickets AS VARCHAR), '')
       || ' | avg_csat=' || COALESCE(CAST(CAST(round_even(CAST(avg_csat AS DECIMAL(38,12)), 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS message
FROM churn_risk_watchlist
ORDER BY rank
LIMIT 10
