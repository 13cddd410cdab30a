-- Expected result of late_data_restatement, stated in DuckDB SQL over the raw tables.
WITH now_r AS (
    SELECT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS metric_month,
           arg_max(plan_name, strftime(event_date, '%Y%m%d') || event_id) FILTER (WHERE plan_name IS NOT NULL) AS plan_name,
           SUM(invoice_amount) AS invoice_amount, SUM(payment_collected) AS payment_collected,
           arg_max(mrr_before, strftime(event_date, '%Y%m%d') || event_id) AS mrr_before,
           arg_max(mrr_after, strftime(event_date, '%Y%m%d') || event_id) AS ending_mrr,
           CAST(SUM(delta_mrr) AS DECIMAL(18,2)) AS net_mrr_change,
           SUM(GREATEST(delta_mrr, 0)) AS expansion_mrr, SUM(LEAST(delta_mrr, 0)) AS contraction_mrr,
           COUNT(*) FILTER (WHERE event_type = 'payment_failed') AS payment_failures,
           MAX(CASE WHEN event_type = 'churn' THEN 1 ELSE 0 END) AS churned_customer
    FROM billing_events WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
then_r AS (
    SELECT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS metric_month,
           arg_max(plan_name, strftime(event_date, '%Y%m%d') || event_id) FILTER (WHERE plan_name IS NOT NULL) AS plan_name,
           SUM(invoice_amount) AS invoice_amount, SUM(payment_collected) AS payment_collected,
           arg_max(mrr_before, strftime(event_date, '%Y%m%d') || event_id) AS mrr_before,
           arg_max(mrr_after, strftime(event_date, '%Y%m%d') || event_id) AS ending_mrr,
           CAST(SUM(delta_mrr) AS DECIMAL(18,2)) AS net_mrr_change,
           SUM(GREATEST(delta_mrr, 0)) AS expansion_mrr, SUM(LEAST(delta_mrr, 0)) AS contraction_mrr,
           COUNT(*) FILTER (WHERE event_type = 'payment_failed') AS payment_failures,
           MAX(CASE WHEN event_type = 'churn' THEN 1 ELSE 0 END) AS churned_customer
    FROM billing_events WHERE customer_id IS NOT NULL AND received_at <= TIMESTAMP '2026-01-01 00:00:00'
    GROUP BY 1, 2
)
SELECT n.customer_id, n.metric_month,
       CASE WHEN t.customer_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
       t.ending_mrr AS ending_mrr_at_cutoff, n.ending_mrr AS ending_mrr_now,
       t.net_mrr_change AS net_mrr_change_at_cutoff, n.net_mrr_change AS net_mrr_change_now
FROM now_r n LEFT JOIN then_r t ON t.customer_id = n.customer_id AND t.metric_month = n.metric_month
WHERE t.customer_id IS NULL
   OR n.plan_name IS DISTINCT FROM t.plan_name OR n.invoice_amount IS DISTINCT FROM t.invoice_amount
   OR n.payment_collected IS DISTINCT FROM t.payment_collected OR n.mrr_before IS DISTINCT FROM t.mrr_before
   OR n.ending_mrr IS DISTINCT FROM t.ending_mrr OR n.net_mrr_change IS DISTINCT FROM t.net_mrr_change
   OR n.expansion_mrr IS DISTINCT FROM t.expansion_mrr OR n.contraction_mrr IS DISTINCT FROM t.contraction_mrr
   OR n.payment_failures IS DISTINCT FROM t.payment_failures OR n.churned_customer IS DISTINCT FROM t.churned_customer
