-- Expected result of monthly_billing, stated in DuckDB SQL over the raw tables.
SELECT customer_id,
       CAST(date_trunc('month', billing_month) AS DATE) AS metric_month,
       arg_max(plan_name, strftime(event_date, '%Y%m%d') || event_id) FILTER (WHERE plan_name IS NOT NULL) AS plan_name,
       CAST(COALESCE(SUM(invoice_amount), 0) AS DECIMAL(18,2)) AS invoice_amount,
       CAST(COALESCE(SUM(payment_collected), 0) AS DECIMAL(18,2)) AS payment_collected,
       arg_max(mrr_before, strftime(event_date, '%Y%m%d') || event_id) AS mrr_before,
       arg_max(mrr_after, strftime(event_date, '%Y%m%d') || event_id) AS ending_mrr,
       CAST(COALESCE(SUM(delta_mrr), 0) AS DECIMAL(18,2)) AS net_mrr_change,
       CAST(COALESCE(SUM(GREATEST(delta_mrr, 0)), 0) AS DECIMAL(18,2)) AS expansion_mrr,
       CAST(COALESCE(SUM(LEAST(delta_mrr, 0)), 0) AS DECIMAL(18,2)) AS contraction_mrr,
       CAST(COUNT(*) FILTER (WHERE event_type = 'payment_failed') AS BIGINT) AS payment_failures,
       CAST(MAX(CASE WHEN event_type = 'churn' THEN 1 ELSE 0 END) AS INTEGER) AS churned_customer,
       CAST(CASE WHEN arg_max(mrr_after, strftime(event_date, '%Y%m%d') || event_id) > 0 THEN 1 ELSE 0 END AS INTEGER) AS active_customer
FROM billing_events
WHERE customer_id IS NOT NULL AND billing_month IS NOT NULL
GROUP BY customer_id, CAST(date_trunc('month', billing_month) AS DATE)
