SELECT c.contract_id, c.customer_id, f.company_name, c.renewal_date, c.cancel_requested, f.plan_name,
       f.ending_mrr AS mrr_at_stake, f.risk_score, f.risk_band
FROM (
  SELECT contract_id, customer_id, cancel_requested, CAST(min(signup_date + to_months(CAST(n * term_months AS INTEGER))) AS DATE) AS renewal_date
  FROM contracts, range(1, 600) AS k(n)
  WHERE term_months >= 1 AND signup_date + to_months(CAST(n * term_months AS INTEGER)) > DATE '2026-06-30'
  GROUP BY ALL
) c
JOIN customer_monthly_metrics f ON f.customer_id = c.customer_id
WHERE f.metric_month = (SELECT max(metric_month) FROM customer_monthly_metrics) AND f.ending_mrr > 0
  AND c.renewal_date <= DATE '2026-09-30'
ORDER BY renewal_date, mrr_at_stake DESC, contract_id
