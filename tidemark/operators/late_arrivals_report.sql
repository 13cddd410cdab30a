-- Expected result of late_arrivals_report, stated in DuckDB SQL over the raw tables.
SELECT source_table, metric_month, row_count, late_rows, max_delay_days,
       CAST(round_even((CAST(((CAST(late_rows AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST(row_count AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS late_share_pct
FROM (
    SELECT source_table, metric_month, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE d > 7) AS late_rows,
           CAST(MAX(d) AS INTEGER) AS max_delay_days
    FROM (
        SELECT 'billing_events' AS source_table, CAST(date_trunc('month', event_date) AS DATE) AS metric_month,
               datediff('day', event_date, CAST(received_at AS DATE)) AS d FROM billing_events
        UNION ALL
        SELECT 'daily_product_usage', CAST(date_trunc('month', usage_date) AS DATE),
               datediff('day', usage_date, CAST(received_at AS DATE)) FROM daily_product_usage
    )
    GROUP BY ALL
)
