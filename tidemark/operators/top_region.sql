-- Expected result of top_region, stated in DuckDB SQL over the raw tables.
SELECT region, CAST(SUM(mrr) AS DECIMAL(18,2)) AS mrr FROM segment_summary
GROUP BY region ORDER BY SUM(mrr) DESC, region LIMIT 1
