-- Expected result of dunning_recovery, stated in DuckDB SQL over the raw tables.
SELECT metric_month, failed_accounts, recovered_next_month, churned_next_month,
       CAST(round_even((CAST(((CAST(recovered_next_month AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST(failed_accounts AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS recovery_rate_pct
FROM (
    SELECT f.metric_month, COUNT(*) AS failed_accounts,
           COUNT(*) FILTER (WHERE n.payment_failures = 0 AND n.payment_collected > 0) AS recovered_next_month,
           COUNT(*) FILTER (WHERE n.churned_customer = 1) AS churned_next_month
    FROM monthly_billing f
    LEFT JOIN monthly_billing n
      ON n.customer_id = f.customer_id AND n.metric_month = CAST(f.metric_month + INTERVAL 1 MONTH AS DATE)
    WHERE f.payment_failures >= 1
    GROUP BY f.metric_month
)
