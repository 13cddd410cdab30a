-- Expected result of cohort_listing, stated in DuckDB SQL over the raw tables.
SELECT * FROM cohort_retention ORDER BY signup_month, months_since_signup
