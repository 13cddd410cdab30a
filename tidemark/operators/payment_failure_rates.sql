-- Expected result of payment_failure_rates, stated in DuckDB SQL over the raw tables.
SELECT metric_month, plan_name, invoices, failures,
       CASE WHEN invoices = 0 THEN NULL
            ELSE CAST(round_even((CAST(((CAST(failures AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST(invoices AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS failure_rate_pct,
       failed_amount
FROM (
    SELECT CAST(date_trunc('month', billing_month) AS DATE) AS metric_month, plan_name,
           COUNT(*) FILTER (WHERE event_type IN ('invoice_paid', 'payment_failed')) AS invoices,
           COUNT(*) FILTER (WHERE event_type = 'payment_failed') AS failures,
           CAST(COALESCE(SUM(invoice_amount) FILTER (WHERE event_type = 'payment_failed'), 0) AS DECIMAL(18,2)) AS failed_amount
    FROM billing_events
    GROUP BY ALL
)
