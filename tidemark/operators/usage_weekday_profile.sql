-- Expected result of usage_weekday_profile, stated in DuckDB SQL over the raw tables.
SELECT c.company_segment,
       CASE WHEN dayofweek(u.usage_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       COUNT(*) AS row_count,
       CAST(SUM(u.active_users) AS DOUBLE) / NULLIF(COUNT(u.active_users), 0) AS active_users_avg,
       CAST(SUM(u.api_calls) AS DOUBLE) / NULLIF(COUNT(u.api_calls), 0) AS api_calls_avg
FROM daily_product_usage u
LEFT JOIN customers c ON c.customer_id = u.customer_id
GROUP BY ALL
