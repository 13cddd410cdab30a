-- Expected result of plan_mix_listing, stated in DuckDB SQL over the raw tables.
SELECT * FROM monthly_plan_mix ORDER BY metric_month, mrr DESC, plan_name NULLS LAST
