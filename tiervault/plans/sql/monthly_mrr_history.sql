-- Revenue by tier at every month end, by joining each month end to its valid rows.
WITH bounds AS (
  SELECT date_trunc('month', min(transaction_date)) AS lo, date_trunc('month', max(transaction_date)) AS hi FROM user_profiles),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) t(m))
SELECT m.month_end, p.subscription_tier, count(*) AS total_active_users,
       CAST(round(count(*) * CASE p.subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 2) AS DOUBLE) AS total_mrr
FROM months m JOIN user_profiles p
  ON p.user_id IS NOT NULL AND p.transaction_date <= m.month_end AND (p.end_date IS NULL OR p.end_date > m.month_end)
GROUP BY m.month_end, p.subscription_tier
