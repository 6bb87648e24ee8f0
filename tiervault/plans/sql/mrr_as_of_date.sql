-- Revenue report recomputed for 2025-09-30 from the history.
SELECT subscription_tier, count(*) AS total_active_users,
       CAST(CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END AS DOUBLE) AS tier_price,
       CAST(round(count(*) * CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 2) AS DOUBLE) AS total_mrr,
       DATE '2025-09-30' AS report_date
FROM user_profiles
WHERE user_id IS NOT NULL AND transaction_date <= DATE '2025-09-30'
  AND (end_date IS NULL OR end_date > DATE '2025-09-30')
GROUP BY subscription_tier
