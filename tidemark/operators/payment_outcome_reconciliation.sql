-- Expected result of payment_outcome_reconciliation, stated in DuckDB SQL over the raw tables.
SELECT customer_id, billing_month, b.billed_failed, a.attempt_failed,
       CASE WHEN a.attempt_failed IS NULL THEN 'no_attempt'
            WHEN b.billed_failed IS NULL THEN 'no_billing'
            WHEN b.billed_failed = a.attempt_failed THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT customer_id, billing_month, bool_or(event_type = 'payment_failed') AS billed_failed
      FROM billing_events WHERE customer_id IS NOT NULL GROUP BY ALL) b
FULL OUTER JOIN
     (SELECT customer_id, billing_month, bool_or(failed) AS attempt_failed
      FROM payment_attempts WHERE customer_id IS NOT NULL GROUP BY ALL) a
USING (customer_id, billing_month)
