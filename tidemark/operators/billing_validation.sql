-- Expected result of billing_validation, stated in DuckDB SQL over the raw tables.
SELECT event_id, customer_id, event_date, billing_month, plan_name, event_type, invoice_amount,
       payment_collected, mrr_before, mrr_after, delta_mrr, received_at,
       CASE WHEN NOT known THEN 'unknown_customer'
            WHEN event_type IS NULL OR event_type NOT IN ('invoice_paid', 'payment_failed', 'plan_change', 'churn') THEN 'unknown_event_type'
            WHEN delta_mrr IS DISTINCT FROM mrr_after - mrr_before THEN 'delta_mismatch'
            WHEN invoice_amount < 0 OR payment_collected < 0 OR mrr_before < 0 OR mrr_after < 0 THEN 'negative_amount'
            WHEN payment_collected > invoice_amount THEN 'overcollected'
            WHEN billing_month IS DISTINCT FROM CAST(date_trunc('month', event_date) AS DATE) THEN 'month_mismatch'
            WHEN plan_name IS NULL THEN 'missing_plan'
            WHEN copy_no > 1 THEN 'duplicate' END AS rule
FROM (
    SELECT b.*, b.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) IS TRUE AS known,
           ROW_NUMBER() OVER (PARTITION BY event_id, customer_id, event_date, billing_month, plan_name, event_type,
                                           invoice_amount, payment_collected, mrr_before, mrr_after, delta_mrr
                              ORDER BY received_at) AS copy_no
    FROM billing_events b
)
