-- Expected result of plan_migration_matrix, stated in DuckDB SQL over the raw tables.
SELECT s.initial_plan, s.current_plan, COUNT(*) AS subscription_count,
       COUNT(*) FILTER (WHERE s.status = 'churned') AS churned,
       CASE WHEN MAX(pi.tier) IS NULL OR MAX(pc.tier) IS NULL THEN 'unknown'
            WHEN MAX(pc.tier) > MAX(pi.tier) THEN 'up'
            WHEN MAX(pc.tier) < MAX(pi.tier) THEN 'down' ELSE 'same' END AS direction
FROM subscriptions s
LEFT JOIN plans pi ON pi.plan_name = s.initial_plan
LEFT JOIN plans pc ON pc.plan_name = s.current_plan
GROUP BY s.initial_plan, s.current_plan
