-- Expected result of mrr_bridge, stated in DuckDB SQL over the raw tables.
SELECT metric_month, opening_mrr, expansion_mrr, contraction_mrr, closing_mrr,
       CASE WHEN opening_mrr = 0 THEN 100.0 ELSE CAST(round_even((CAST(((CAST((opening_mrr + expansion_mrr + contraction_mrr) * 100 AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST((opening_mrr) * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS net_revenue_retention_pct
FROM (
    SELECT metric_month,
           CAST(SUM(mrr_before) AS DECIMAL(18,2)) AS opening_mrr,
           CAST(SUM(expansion_mrr) AS DECIMAL(18,2)) AS expansion_mrr,
           CAST(SUM(contraction_mrr) AS DECIMAL(18,2)) AS contraction_mrr,
           CAST(SUM(ending_mrr) AS DECIMAL(18,2)) AS closing_mrr
    FROM customer_monthly_metrics
    GROUP BY metric_month
)
