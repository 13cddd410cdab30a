WITH spans AS (
  SELECT customer_id, min(usage_date) AS first_day, (SELECT max(usage_date) FROM daily_product_usage) AS last_day
  FROM daily_product_usage GROUP BY customer_id
), days AS (
  SELECT customer_id, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS usage_date FROM spans
), daily AS (
  SELECT customer_id, usage_date, sum(active_users) AS users FROM daily_product_usage GROUP BY ALL
), sums AS (
  SELECT d.customer_id, d.first_day, d.usage_date,
         sum(coalesce(u.users, 0)) OVER (PARTITION BY d.customer_id ORDER BY d.usage_date ROWS 27 PRECEDING) AS short_sum,
         sum(coalesce(u.users, 0)) OVER (PARTITION BY d.customer_id ORDER BY d.usage_date ROWS 83 PRECEDING) AS long_sum
  FROM days d LEFT JOIN daily u USING (customer_id, usage_date)
), falling AS (
  SELECT customer_id, usage_date, round_even(3 * short_sum / long_sum, 3) AS ratio
  FROM sums WHERE usage_date >= first_day + 83 AND long_sum > 0 AND round_even(3 * short_sum / long_sum, 3) < 0.72
), marked AS (
  SELECT *, coalesce(usage_date - lag(usage_date) OVER w > 28, true) AS begins FROM falling WINDOW w AS (PARTITION BY customer_id ORDER BY usage_date)
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY usage_date) AS episode FROM marked
)
SELECT n.customer_id, min(usage_date) AS started_on, max(usage_date) AS last_decline_on, count(*) AS decline_days,
       min(ratio) AS lowest_ratio, CAST(any_value(s.end_date) - min(usage_date) AS INTEGER) AS days_before_end
FROM numbered n LEFT JOIN subscriptions s USING (customer_id)
GROUP BY n.customer_id, episode
