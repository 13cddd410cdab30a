WITH long AS (
  SELECT metric_month, unnest(['plan_name', 'region', 'industry', 'acquisition_channel', 'company_segment']) AS dimension,
         unnest([plan_name, region, industry, acquisition_channel, company_segment]) AS value, ending_mrr
  FROM customer_monthly_metrics
), flagged AS (
  SELECT a.metric_month, (SELECT max(metric_month) FROM customer_monthly_metrics b WHERE b.metric_month < a.metric_month) AS before
  FROM revenue_anomalies a
), moved AS (
  SELECT f.metric_month, dimension, value,
         coalesce(sum(ending_mrr) FILTER (l.metric_month = f.metric_month), 0) AS mrr,
         coalesce(sum(ending_mrr) FILTER (l.metric_month = f.before), 0) AS prior_mrr
  FROM flagged f JOIN long l ON l.metric_month IN (f.metric_month, f.before) GROUP BY ALL
)
SELECT metric_month, dimension, value, CAST(mrr AS DECIMAL(18,2)) AS mrr, CAST(prior_mrr AS DECIMAL(18,2)) AS prior_mrr,
       CAST(mrr - prior_mrr AS DECIMAL(18,2)) AS mrr_change,
       round_even(CAST(mrr - prior_mrr AS DOUBLE) * 100 / nullif(CAST(sum(prior_mrr) OVER (PARTITION BY metric_month, dimension) AS DOUBLE), 0), 2) AS contribution_pct
FROM moved
