-- Expected result of plan_schedule, stated in DuckDB SQL over the raw tables.
WITH ladder AS (
    SELECT plan_name, CAST(ROW_NUMBER() OVER (ORDER BY tier, plan_name) AS INTEGER) AS pos
    FROM plans WHERE tier IS NOT NULL AND plan_name IS NOT NULL
),
m AS (
    SELECT sm.customer_id, sm.metric_month, sm.month_index, s.initial_plan, s.current_plan, s.health_band,
           li.pos AS p_init, lc.pos AS p_cur
    FROM subscription_months sm
    JOIN subscriptions s ON s.customer_id = sm.customer_id
    LEFT JOIN ladder li ON li.plan_name = s.initial_plan
    LEFT JOIN ladder lc ON lc.plan_name = s.current_plan
)
SELECT m.customer_id, m.metric_month, m.month_index,
       CASE WHEN m.initial_plan = m.current_plan THEN m.initial_plan
            WHEN m.health_band = 'expansion' THEN
                CASE WHEN m.month_index <= 2 THEN m.initial_plan
                     WHEN m.month_index <= 6 THEN
                         CASE WHEN m.p_init IS NOT NULL AND m.p_cur IS NOT NULL AND m.p_cur - m.p_init >= 2
                              THEN up.plan_name ELSE m.current_plan END
                     ELSE m.current_plan END
            WHEN m.health_band = 'at_risk' THEN
                CASE WHEN m.month_index <= 4 THEN m.initial_plan ELSE m.current_plan END
            ELSE m.current_plan END AS plan_name
FROM m LEFT JOIN ladder up ON up.pos = m.p_init + 1
