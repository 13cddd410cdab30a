-- Expected result of billing_ledger, stated in DuckDB SQL over the raw tables.
WITH m AS (
    SELECT ps.customer_id, ps.metric_month, ps.plan_name, s.status, s.end_date, p.monthly_price AS price,
           a.failed, a.day_offset
    FROM plan_schedule ps
    JOIN subscriptions s ON s.customer_id = ps.customer_id
    LEFT JOIN plans p ON p.plan_name = ps.plan_name
    LEFT JOIN (SELECT customer_id, billing_month, bool_or(failed) AS failed, MIN(day_offset) AS day_offset
               FROM payment_attempts WHERE customer_id IS NOT NULL GROUP BY ALL) a
      ON a.customer_id = ps.customer_id AND a.billing_month = ps.metric_month
),
e AS (
    SELECT *,
           CASE WHEN status = 'churned' AND metric_month = CAST(date_trunc('month', end_date) AS DATE) THEN 'churn'
                WHEN COALESCE(failed, FALSE) THEN 'payment_failed' ELSE 'invoice_paid' END AS event_type
    FROM m
),
v AS (
    SELECT *,
           CASE WHEN event_type = 'churn' THEN 0.00::DECIMAL(18,2) ELSE price END AS invoice_amount,
           CASE WHEN event_type IN ('churn', 'payment_failed') THEN 0.00::DECIMAL(18,2) ELSE price END AS payment_collected,
           CASE WHEN event_type = 'churn' THEN 0.00::DECIMAL(18,2) ELSE price END AS mrr_after
    FROM e
),
b AS (
    SELECT *, CAST(COALESCE(last_value(CASE WHEN event_type <> 'payment_failed' THEN mrr_after END IGNORE NULLS)
                   OVER (PARTITION BY customer_id ORDER BY metric_month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(18,2)) AS mrr_before
    FROM v
)
SELECT 'BE-' || customer_id || '-' || strftime(metric_month, '%Y%m') AS event_id, customer_id,
       CASE WHEN day_offset IS NULL THEN metric_month ELSE CAST(metric_month + to_days(day_offset) AS DATE) END AS event_date,
       metric_month AS billing_month, plan_name, event_type,
       CAST(invoice_amount AS DECIMAL(18,2)) AS invoice_amount, CAST(payment_collected AS DECIMAL(18,2)) AS payment_collected,
       mrr_before, CAST(mrr_after AS DECIMAL(18,2)) AS mrr_after, CAST(mrr_after - mrr_before AS DECIMAL(18,2)) AS delta_mrr
FROM b
