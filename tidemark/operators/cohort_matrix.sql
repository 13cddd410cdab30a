-- Expected result of cohort_matrix, stated in DuckDB SQL over the raw tables.
SELECT strftime(signup_month, '%Y-%m') AS cohort_label,
       MAX(CASE WHEN months_since_signup = 0 THEN retention_rate_pct END) AS tenure_0,
       MAX(CASE WHEN months_since_signup = 1 THEN retention_rate_pct END) AS tenure_1,
       MAX(CASE WHEN months_since_signup = 2 THEN retention_rate_pct END) AS tenure_2,
       MAX(CASE WHEN months_since_signup = 3 THEN retention_rate_pct END) AS tenure_3,
       MAX(CASE WHEN months_since_signup = 4 THEN retention_rate_pct END) AS tenure_4,
       MAX(CASE WHEN months_since_signup = 5 THEN retention_rate_pct END) AS tenure_5,
       MAX(CASE WHEN months_since_signup = 6 THEN retention_rate_pct END) AS tenure_6,
       MAX(CASE WHEN months_since_signup = 7 THEN retention_rate_pct END) AS tenure_7,
       MAX(CASE WHEN months_since_signup = 8 THEN retention_rate_pct END) AS tenure_8,
       MAX(CASE WHEN months_since_signup = 9 THEN retention_rate_pct END) AS tenure_9,
       MAX(CASE WHEN months_since_signup = 10 THEN retention_rate_pct END) AS tenure_10,
       MAX(CASE WHEN months_since_signup = 11 THEN retention_rate_pct END) AS tenure_11,
       MAX(CASE WHEN months_since_signup = 12 THEN retention_rate_pct END) AS tenure_12,
       MAX(CASE WHEN months_since_signup = 13 THEN retention_rate_pct END) AS tenure_13,
       MAX(CASE WHEN months_since_signup = 14 THEN retention_rate_pct END) AS tenure_14,
       MAX(CASE WHEN months_since_signup = 15 THEN retention_rate_pct END) AS tenure_15,
       MAX(CASE WHEN months_since_signup = 16 THEN retention_rate_pct END) AS tenure_16,
       MAX(CASE WHEN months_since_signup = 17 THEN retention_rate_pct END) AS tenure_17,
       MAX(CASE WHEN months_since_signup = 18 THEN retention_rate_pct END) AS tenure_18,
       MAX(CASE WHEN months_since_signup = 19 THEN retention_rate_pct END) AS tenure_19,
       MAX(CASE WHEN months_since_signup = 20 THEN retention_rate_pct END) AS tenure_20,
       MAX(CASE WHEN months_since_signup = 21 THEN retention_rate_pct END) AS tenure_21,
       MAX(CASE WHEN months_since_signup = 22 THEN retention_rate_pct END) AS tenure_22,
       MAX(CASE WHEN months_since_signup = 23 THEN retention_rate_pct END) AS tenure_23,
       MAX(CASE WHEN months_since_signup = 24 THEN retention_rate_pct END) AS tenure_24,
       MAX(CASE WHEN months_since_signup = 25 THEN retention_rate_pct END) AS tenure_25,
       MAX(CASE WHEN months_since_signup = 26 THEN retention_rate_pct END) AS tenure_26,
       MAX(CASE WHEN months_since_signup = 27 THEN retention_rate_pct END) AS tenure_27,
       MAX(CASE WHEN months_since_signup = 28 THEN retention_rate_pct END) AS tenure_28,
       MAX(CASE WHEN months_since_signup = 29 THEN retention_rate_pct END) AS tenure_29,
       MAX(CASE WHEN months_since_signup = 30 THEN retention_rate_pct END) AS tenure_30,
       MAX(CASE WHEN months_since_signup = 31 THEN retention_rate_pct END) AS tenure_31,
       MAX(CASE WHEN months_since_signup = 32 THEN retention_rate_pct END) AS tenure_32,
       MAX(CASE WHEN months_since_signup = 33 THEN retention_rate_pct END) AS tenure_33,
       MAX(CASE WHEN months_since_signup = 34 THEN retention_rate_pct END) AS tenure_34,
       MAX(CASE WHEN months_since_signup = 35 THEN retention_rate_pct END) AS tenure_35,
       MAX(CASE WHEN months_since_signup = 36 THEN retention_rate_pct END) AS tenure_36,
       MAX(CASE WHEN months_since_signup = 37 THEN retention_rate_pct END) AS tenure_37,
       MAX(CASE WHEN months_since_signup = 38 THEN retention_rate_pct END) AS tenure_38,
       MAX(CASE WHEN months_since_signup = 39 THEN retention_rate_pct END) AS tenure_39,
       MAX(CASE WHEN months_since_signup = 40 THEN retention_rate_pct END) AS tenure_40,
       MAX(CASE WHEN months_since_signup = 41 THEN retention_rate_pct END) AS tenure_41
FROM cohort_retention
GROUP BY signup_month
ORDER BY cohort_label
