-- Expected result of customer_monthly_metrics, stated in DuckDB SQL over the raw tables.
SELECT *,
       CASE WHEN risk_score >= 55 THEN 'high' WHEN risk_score >= 30 THEN 'medium' ELSE 'low' END AS risk_band
FROM (
    SELECT *,
           CAST(LEAST(100,
                (CASE WHEN usage_ratio_vs_trailing_3m < 0.72 THEN 35 ELSE 0 END)
              + (CASE WHEN payment_failures >= 1 THEN 25 ELSE 0 END)
              + (CASE WHEN high_priority_tickets >= 2 THEN 20 ELSE 0 END)
              + (CASE WHEN avg_csat < 3.9 THEN 12 ELSE 0 END)
              + (CASE WHEN contraction_mrr < 0 THEN 8 ELSE 0 END)) AS INTEGER) AS risk_score
    FROM (
        SELECT b.customer_id, b.metric_month, b.plan_name, b.invoice_amount, b.payment_collected, b.mrr_before,
               b.ending_mrr, b.net_mrr_change, b.expansion_mrr, b.contraction_mrr, b.payment_failures,
               b.churned_customer, b.active_customer,
               COALESCE(u.active_users_avg, 0.0) AS active_users_avg,
               COALESCE(u.active_users_peak, 0) AS active_users_peak,
               COALESCE(u.api_calls_total, 0) AS api_calls_total,
               COALESCE(u.workflow_runs_total, 0) AS workflow_runs_total,
               COALESCE(u.feature_adoption_avg, 0.0) AS feature_adoption_avg,
               COALESCE(u.usage_ratio_vs_trailing_3m, 1.0) AS usage_ratio_vs_trailing_3m,
               COALESCE(t.ticket_count, 0) AS ticket_count,
               COALESCE(t.high_priority_tickets, 0) AS high_priority_tickets,
               COALESCE(t.avg_resolution_hours, 0.0) AS avg_resolution_hours,
               COALESCE(t.avg_csat, 5.0) AS avg_csat,
               c.company_name, c.signup_date, c.region, c.industry, c.acquisition_channel, c.company_segment,
               s.status, c.initial_plan, c.current_plan, s.health_band, c.end_date,
               CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
               CAST((year(b.metric_month) - year(c.signup_date)) * 12
                    + (month(b.metric_month) - month(c.signup_date)) AS INTEGER) AS months_since_signup
        FROM monthly_billing b
        LEFT JOIN usage_trend u ON u.customer_id = b.customer_id AND u.metric_month = b.metric_month
        LEFT JOIN monthly_tickets t ON t.customer_id = b.customer_id AND t.metric_month = b.metric_month
        LEFT JOIN customers c ON c.customer_id = b.customer_id
        LEFT JOIN subscriptions s ON s.customer_id = b.customer_id
    )
)
