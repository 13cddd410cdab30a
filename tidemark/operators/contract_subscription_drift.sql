-- Expected result of contract_subscription_drift, stated in DuckDB SQL over the raw tables.
WITH c AS (
    SELECT customer_id, arg_max(status, contract_id) AS status, arg_max(end_date, contract_id) AS end_date,
           arg_max(current_plan, contract_id) AS current_plan
    FROM subscription_lifecycle GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'only_contract'
            WHEN c.customer_id IS NULL THEN 'only_subscription' ELSE 'differs' END AS drift_kind,
       c.status AS contract_status, s.status AS subscription_status,
       c.end_date AS contract_end_date, s.end_date AS subscription_end_date,
       c.current_plan AS contract_current_plan, s.current_plan AS subscription_current_plan
FROM c FULL OUTER JOIN subscriptions s USING (customer_id)
WHERE s.customer_id IS NULL OR c.customer_id IS NULL
   OR c.status IS DISTINCT FROM s.status OR c.end_date IS DISTINCT FROM s.end_date
   OR c.current_plan IS DISTINCT FROM s.current_plan
