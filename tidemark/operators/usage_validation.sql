-- Expected result of usage_validation, stated in DuckDB SQL over the raw tables.
SELECT usage_date, customer_id, workspace_id, active_users, api_calls, workflow_runs, feature_adoption_score,
       received_at,
       CASE WHEN NOT known THEN 'unknown_customer'
            WHEN active_users IS NULL THEN 'missing_users'
            WHEN active_users < 0 OR api_calls < 0 OR workflow_runs < 0 THEN 'negative_count'
            WHEN feature_adoption_score IS NOT NULL AND (feature_adoption_score < 0 OR feature_adoption_score > 1) THEN 'adoption_out_of_range'
            WHEN copy_no > 1 THEN 'duplicate' END AS rule
FROM (
    SELECT u.*, u.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) IS TRUE AS known,
           ROW_NUMBER() OVER (PARTITION BY usage_date, customer_id, workspace_id, active_users, api_calls,
                                           workflow_runs, feature_adoption_score, received_at) AS copy_no
    FROM daily_product_usage u
)
