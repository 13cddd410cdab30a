-- Expected result of subscription_lifecycle, stated in DuckDB SQL over the raw tables.
WITH ladder AS (
    SELECT plan_name, CAST(ROW_NUMBER() OVER (ORDER BY tier, plan_name) AS INTEGER) AS pos
    FROM plans WHERE tier IS NOT NULL AND plan_name IS NOT NULL
),
c AS (
    SELECT k.*, l.pos AS init_pos,
           (CAST(k.signup_date + to_months(k.term_months) AS DATE)) AS candidate
    FROM contracts k LEFT JOIN ladder l ON l.plan_name = k.initial_plan
),
d AS (
    SELECT *, (COALESCE(cancel_requested, FALSE) AND term_months IS NOT NULL AND candidate <= DATE '2026-06-30') AS ends,
           LEAST(GREATEST(init_pos + COALESCE(tier_steps, 0), 1), (SELECT MAX(pos) FROM ladder)) AS target
    FROM c
)
SELECT d.contract_id, d.customer_id, d.signup_date, d.signup_date AS start_date,
       CASE WHEN ends THEN candidate END AS end_date,
       CASE WHEN ends THEN 'churned' ELSE 'active' END AS status,
       d.initial_plan,
       CASE WHEN d.init_pos IS NULL THEN d.initial_plan ELSE t.plan_name END AS current_plan,
       d.health_band
FROM d LEFT JOIN ladder t ON t.pos = d.target
