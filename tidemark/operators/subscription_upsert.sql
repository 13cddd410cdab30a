-- Expected result of subscription_upsert, stated in DuckDB SQL over the raw tables.
WITH l AS (
    SELECT customer_id, arg_max(signup_date, contract_id) AS signup_date, arg_max(end_date, contract_id) AS end_date,
           arg_max(status, contract_id) AS status, arg_max(initial_plan, contract_id) AS initial_plan,
           arg_max(current_plan, contract_id) AS current_plan, arg_max(health_band, contract_id) AS health_band
    FROM subscription_lifecycle GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN t.customer_id IS NOT NULL THEN t.company_name ELSE c.company_name END AS company_name,
       CASE WHEN l.customer_id IS NOT NULL THEN l.signup_date ELSE t.signup_date END AS signup_date,
       CASE WHEN t.customer_id IS NOT NULL THEN t.start_date ELSE l.signup_date END AS start_date,
       CASE WHEN l.customer_id IS NOT NULL THEN l.end_date ELSE t.end_date END AS end_date,
       CASE WHEN l.customer_id IS NOT NULL THEN l.status ELSE t.status END AS status,
       CASE WHEN l.customer_id IS NOT NULL THEN l.initial_plan ELSE t.initial_plan END AS initial_plan,
       CASE WHEN l.customer_id IS NOT NULL THEN l.current_plan ELSE t.current_plan END AS current_plan,
       CASE WHEN l.customer_id IS NOT NULL THEN l.health_band ELSE t.health_band END AS health_band
FROM subscriptions t
FULL OUTER JOIN l USING (customer_id)
LEFT JOIN customers c USING (customer_id)
