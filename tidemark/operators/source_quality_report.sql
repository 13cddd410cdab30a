-- Expected result of source_quality_report, stated in DuckDB SQL over the raw tables.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(company_name) AS null_count, COUNT(DISTINCT company_name) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'signup_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(signup_date) AS null_count, COUNT(DISTINCT signup_date) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(region) AS null_count, COUNT(DISTINCT region) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'industry' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(industry) AS null_count, COUNT(DISTINCT industry) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'acquisition_channel' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(acquisition_channel) AS null_count, COUNT(DISTINCT acquisition_channel) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'company_segment' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(company_segment) AS null_count, COUNT(DISTINCT company_segment) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'status' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(status) AS null_count, COUNT(DISTINCT status) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'initial_plan' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(initial_plan) AS null_count, COUNT(DISTINCT initial_plan) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'current_plan' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(current_plan) AS null_count, COUNT(DISTINCT current_plan) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'health_band' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(health_band) AS null_count, COUNT(DISTINCT health_band) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'end_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(end_date) AS null_count, COUNT(DISTINCT end_date) AS distinct_count, ((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))) AS repeated_rows FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'company_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(company_name) AS null_count, COUNT(DISTINCT company_name) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'signup_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(signup_date) AS null_count, COUNT(DISTINCT signup_date) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(start_date) AS null_count, COUNT(DISTINCT start_date) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(end_date) AS null_count, COUNT(DISTINCT end_date) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(status) AS null_count, COUNT(DISTINCT status) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'initial_plan' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(initial_plan) AS null_count, COUNT(DISTINCT initial_plan) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'current_plan' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(current_plan) AS null_count, COUNT(DISTINCT current_plan) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'health_band' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(health_band) AS null_count, COUNT(DISTINCT health_band) AS distinct_count, ((SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions))) AS repeated_rows FROM subscriptions
UNION ALL
SELECT 'billing_events' AS table_name, 'event_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(event_id) AS null_count, COUNT(DISTINCT event_id) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'event_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(event_date) AS null_count, COUNT(DISTINCT event_date) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'billing_month' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(billing_month) AS null_count, COUNT(DISTINCT billing_month) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'plan_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(plan_name) AS null_count, COUNT(DISTINCT plan_name) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'event_type' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(event_type) AS null_count, COUNT(DISTINCT event_type) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'invoice_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(invoice_amount) AS null_count, COUNT(DISTINCT invoice_amount) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'payment_collected' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(payment_collected) AS null_count, COUNT(DISTINCT payment_collected) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'mrr_before' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(mrr_before) AS null_count, COUNT(DISTINCT mrr_before) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'mrr_after' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(mrr_after) AS null_count, COUNT(DISTINCT mrr_after) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'delta_mrr' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(delta_mrr) AS null_count, COUNT(DISTINCT delta_mrr) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'billing_events' AS table_name, 'received_at' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(received_at) AS null_count, COUNT(DISTINCT received_at) AS distinct_count, ((SELECT COUNT(*) FROM billing_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_events))) AS repeated_rows FROM billing_events
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'usage_date' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(usage_date) AS null_count, COUNT(DISTINCT usage_date) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'workspace_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(workspace_id) AS null_count, COUNT(DISTINCT workspace_id) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'active_users' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(active_users) AS null_count, COUNT(DISTINCT active_users) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'api_calls' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(api_calls) AS null_count, COUNT(DISTINCT api_calls) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'workflow_runs' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(workflow_runs) AS null_count, COUNT(DISTINCT workflow_runs) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'feature_adoption_score' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(feature_adoption_score) AS null_count, COUNT(DISTINCT feature_adoption_score) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'daily_product_usage' AS table_name, 'received_at' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(received_at) AS null_count, COUNT(DISTINCT received_at) AS distinct_count, ((SELECT COUNT(*) FROM daily_product_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_product_usage))) AS repeated_rows FROM daily_product_usage
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ticket_id) AS null_count, COUNT(DISTINCT ticket_id) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'opened_at' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(opened_at) AS null_count, COUNT(DISTINCT opened_at) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_category' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(ticket_category) AS null_count, COUNT(DISTINCT ticket_category) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'severity' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(severity) AS null_count, COUNT(DISTINCT severity) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'resolution_hours' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(resolution_hours) AS null_count, COUNT(DISTINCT resolution_hours) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'csat' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(csat) AS null_count, COUNT(DISTINCT csat) AS distinct_count, ((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets))) AS repeated_rows FROM support_tickets
