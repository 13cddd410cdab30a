-- Expected result of subscription_days, stated in DuckDB SQL over the raw tables.
WITH ladder AS (
    SELECT plan_name, CAST(ROW_NUMBER() OVER (ORDER BY tier, plan_name) AS INTEGER) AS pos
    FROM plans WHERE tier IS NOT NULL AND plan_name IS NOT NULL
),
s AS (
    SELECT s.customer_id, s.signup_date, s.initial_plan, s.current_plan, s.health_band, c.company_segment,
           li.pos AS p_init, lc.pos AS p_cur, up.plan_name AS up_plan,
           GREATEST(s.signup_date, DATE '2023-01-01') AS d0,
           LEAST(COALESCE(s.end_date, DATE '2026-06-30'), DATE '2026-06-30') AS d1
    FROM subscriptions s
    JOIN customers c ON c.customer_id = s.customer_id
    LEFT JOIN ladder li ON li.plan_name = s.initial_plan
    LEFT JOIN ladder lc ON lc.plan_name = s.current_plan
    LEFT JOIN ladder up ON up.pos = li.pos + 1
    WHERE s.signup_date IS NOT NULL
),
d AS (
    SELECT *, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS usage_date FROM s WHERE d1 >= d0
),
i AS (
    SELECT *, CAST((year(usage_date) - year(signup_date)) * 12 + (month(usage_date) - month(signup_date)) AS INTEGER) AS month_index
    FROM d
)
SELECT customer_id, usage_date, company_segment, month_index,
       CASE WHEN initial_plan = current_plan THEN initial_plan
            WHEN health_band = 'expansion' THEN
                CASE WHEN month_index <= 2 THEN initial_plan
                     WHEN month_index <= 6 THEN
                         CASE WHEN p_init IS NOT NULL AND p_cur IS NOT NULL AND p_cur - p_init >= 2
                              THEN up_plan ELSE current_plan END
                     ELSE current_plan END
            WHEN health_band = 'at_risk' THEN
                CASE WHEN month_index <= 4 THEN initial_plan ELSE current_plan END
            ELSE current_plan END AS plan_name,
       dayofweek(usage_date) IN (0, 6) AS is_weekend
FROM i
