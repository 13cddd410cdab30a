-- Expected result of regional_health_listing, stated in DuckDB SQL over the raw tables.
SELECT * FROM regional_health_summary ORDER BY metric_month DESC, mrr DESC, region NULLS LAST
