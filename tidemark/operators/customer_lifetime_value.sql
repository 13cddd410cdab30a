WITH aged AS (
  SELECT customer_id, health_band, coalesce(end_date <= DATE '2026-06-30', false) AS ended,
         datediff('month', signup_date, CASE WHEN end_date <= DATE '2026-06-30' THEN end_date ELSE DATE '2026-06-30' END) AS age
  FROM subscriptions
), hazard AS (
  SELECT a.health_band, t.s, 1 - count(*) FILTER (ended AND age = t.s) / nullif(count(*) FILTER (age >= t.s), 0) AS share
  FROM aged a, range(0, 200) AS t(s) WHERE age >= 0 GROUP BY ALL
), survival AS (
  SELECT health_band, s, product(coalesce(share, 1)) OVER (PARTITION BY health_band ORDER BY s) AS alive FROM hazard
)
SELECT a.customer_id, a.health_band, CAST(a.age AS INTEGER) AS age_months, f.ending_mrr AS current_mrr,
       max(later.alive / now.alive) FILTER (later.s = a.age + 24) AS survival_probability,
       CAST(f.ending_mrr AS DOUBLE) * sum(later.alive / now.alive) AS expected_revenue
FROM aged a
JOIN customer_monthly_metrics f ON f.customer_id = a.customer_id
JOIN survival now ON now.health_band = a.health_band AND now.s = a.age
JOIN survival later ON later.health_band = a.health_band AND later.s BETWEEN a.age + 1 AND a.age + 24
WHERE NOT a.ended AND a.age >= 0 AND f.ending_mrr > 0
  AND f.metric_month = (SELECT max(metric_month) FROM customer_monthly_metrics)
GROUP BY a.customer_id, a.health_band, a.age, f.ending_mrr
