-- Expected result of monthly_kpis, stated in DuckDB SQL over the raw tables.
SELECT metric_month, active_customers, mrr, collected_revenue, churned_customers, payment_failures,
       avg_csat, avg_feature_adoption, CASE WHEN active_customers = 0 THEN NULL ELSE CAST(round_even((CAST(((CAST((mrr) * 100 AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(CAST(active_customers AS HUGEINT) * 100, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS arpa, prior_month_mrr, CASE WHEN prior_month_mrr IS NULL THEN 0.0 WHEN mrr - prior_month_mrr = 0 AND prior_month_mrr = 0 THEN 0.0 WHEN prior_month_mrr = 0 THEN NULL ELSE CAST(round_even((CAST(((CAST((mrr - prior_month_mrr) * 100 AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST((prior_month_mrr) * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS mrr_growth_pct,
       prior_month_active, CASE WHEN prior_month_active IS NULL THEN 0.0 WHEN churned_customers = 0 AND prior_month_active = 0 THEN 0.0 WHEN prior_month_active = 0 THEN NULL ELSE CAST(round_even((CAST(((CAST(churned_customers AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST(prior_month_active AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS logo_churn_rate_pct,
       opening_mrr, expansion_mrr, contraction_mrr, closing_mrr, CASE WHEN opening_mrr = 0 THEN 100.0 ELSE CAST(round_even((CAST(((CAST((opening_mrr + expansion_mrr + contraction_mrr) * 100 AS HUGEINT)) * 100) * 1000000000000000000::HUGEINT // NULLIF(CAST((opening_mrr) * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) END AS net_revenue_retention_pct
FROM (
    SELECT *, LAG(mrr) OVER (ORDER BY metric_month) AS prior_month_mrr,
              LAG(active_customers) OVER (ORDER BY metric_month) AS prior_month_active
    FROM (
        SELECT metric_month,
               CAST(SUM(active_customer) AS BIGINT) AS active_customers,
               CAST(SUM(ending_mrr) AS DECIMAL(18,2)) AS mrr,
               CAST(SUM(payment_collected) AS DECIMAL(18,2)) AS collected_revenue,
               CAST(SUM(churned_customer) AS BIGINT) AS churned_customers,
               CAST(SUM(payment_failures) AS BIGINT) AS payment_failures,
               CAST(round_even((CAST((SUM(CAST(round(avg_csat * 1000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(avg_csat) * 1000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_csat,
               CAST(round_even((CAST((SUM(CAST(round(feature_adoption_avg * 1000000000000000) AS HUGEINT))) * 1000000000000000000::HUGEINT // NULLIF(COUNT(feature_adoption_avg) * 1000000000000000::HUGEINT, 0) AS DECIMAL(38,0)) * 0.000000000000000001::DECIMAL(19,18)), 2) AS DOUBLE) AS avg_feature_adoption,
               CAST(SUM(mrr_before) AS DECIMAL(18,2)) AS opening_mrr,
               CAST(SUM(expansion_mrr) AS DECIMAL(18,2)) AS expansion_mrr,
               CAST(SUM(contraction_mrr) AS DECIMAL(18,2)) AS contraction_mrr,
               CAST(SUM(ending_mrr) AS DECIMAL(18,2)) AS closing_mrr
        FROM customer_monthly_metrics
        GROUP BY metric_month
    )
)
