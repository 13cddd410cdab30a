-- Expected result of customer_lifetime_revenue, stated in DuckDB SQL over the raw tables.
SELECT customer_id, MIN(metric_month) AS first_billing_month, MAX(metric_month) AS last_billing_month,
       COUNT(*) AS months_billed,
       CAST(SUM(invoice_amount) AS DECIMAL(18,2)) AS lifetime_invoiced,
       CAST(SUM(payment_collected) AS DECIMAL(18,2)) AS lifetime_collected,
       CAST(SUM(payment_failures) AS BIGINT) AS payment_failures,
       arg_max(ending_mrr, metric_month) AS latest_ending_mrr,
       MAX(churned_customer) = 1 AS ever_churned
FROM monthly_billing
GROUP BY customer_id
