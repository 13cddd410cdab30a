-- Expected result of customer_profile, stated in DuckDB SQL over the raw tables.
SELECT c.customer_id, c.company_name, c.signup_date, c.region, c.industry, c.acquisition_channel,
       c.company_segment, s.status, s.initial_plan, s.current_plan, s.health_band, s.end_date
FROM customers c LEFT JOIN subscriptions s ON s.customer_id = c.customer_id
