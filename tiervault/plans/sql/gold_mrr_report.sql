-- Active subscribers per tier, priced, dated today.
SELECT subscription_tier, count(user_id) AS total_active_users,
       CAST(CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END AS DOUBLE) AS tier_price,
       CAST(round(count(user_id) * CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 2) AS DOUBLE) AS total_mrr,
       current_date AS report_date
FROM user_profiles WHERE is_active GROUP BY subscription_tier
