-- Expected result of revenue_anomalies, stated in DuckDB SQL over the raw tables.
SELECT metric_month, mrr, mrr_growth_pct, logo_churn_rate_pct, net_revenue_retention_pct, growth_z_score, flagged
FROM (
    SELECT *, (abs(mrr_growth_pct) >= 8 OR abs(growth_z_score) >= 1.4 OR logo_churn_rate_pct >= 6
               OR mrr_growth_pct IS NULL OR logo_churn_rate_pct IS NULL) AS flagged
    FROM (
        SELECT *, round_even(CASE WHEN var_n2 = 0 THEN CAST(n * g - s1 AS DOUBLE) / CAST(n AS DOUBLE)
                                  ELSE CAST(n * g - s1 AS DOUBLE) / sqrt(CAST(var_n2 AS DOUBLE)) END, 2) AS growth_z_score
        FROM (
            SELECT *, n * s2 - s1 * s1 AS var_n2
            FROM (
                SELECT *, CAST(mrr_growth_pct AS DECIMAL(20,2)) AS g,
                       CAST(COUNT(mrr_growth_pct) OVER () AS DECIMAL(20,0)) AS n,
                       SUM(CAST(mrr_growth_pct AS DECIMAL(20,2))) OVER () AS s1,
                       SUM(CAST(mrr_growth_pct AS DECIMAL(20,2)) * CAST(mrr_growth_pct AS DECIMAL(20,2))) OVER () AS s2
                FROM monthly_kpis
                WHERE metric_month >= (SELECT MIN(metric_month) FROM monthly_kpis) + INTERVAL 4 MONTH
            )
        )
    )
)
WHERE flagged
