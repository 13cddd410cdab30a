-- Expected result of segment_slice, stated in DuckDB SQL over the raw tables.
SELECT plan_name || ' | ' || region AS slice_label, mrr, high_risk_customers FROM segment_summary
