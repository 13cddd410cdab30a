-- Expected result of orphan_accounts, stated in DuckDB SQL over the raw tables.
SELECT 'billing_events' AS source_table, customer_id, COUNT(*) AS row_count,
       MIN(event_date) AS first_date, MAX(event_date) AS last_date
FROM billing_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'daily_product_usage', customer_id, COUNT(*), MIN(usage_date), MAX(usage_date)
FROM daily_product_usage WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'support_tickets', customer_id, COUNT(*), MIN(CAST(opened_at AS DATE)), MAX(CAST(opened_at AS DATE))
FROM support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
