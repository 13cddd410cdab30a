-- Expected result of segment_values, stated in DuckDB SQL over the raw tables.
SELECT * FROM (
    SELECT DISTINCT 'plan_name' AS dimension, plan_name AS value FROM segment_summary WHERE plan_name IS NOT NULL
    UNION
    SELECT DISTINCT 'region' AS dimension, region AS value FROM segment_summary WHERE region IS NOT NULL
)
ORDER BY dimension, value
