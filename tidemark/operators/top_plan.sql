-- Expected result of top_plan, stated in DuckDB SQL over the raw tables.
SELECT plan_name, CAST(SUM(mrr) AS DECIMAL(18,2)) AS mrr FROM segment_summary
GROUP BY plan_name ORDER BY SUM(mrr) DESC, plan_name LIMIT 1
