-- Expected result of billing_event_dedup, stated in DuckDB SQL over the raw tables.
SELECT event_id, customer_id, event_date, billing_month, plan_name, event_type, invoice_amount,
       payment_collected, mrr_before, mrr_after, delta_mrr, MIN(received_at) AS received_at
FROM billing_events
GROUP BY ALL
