-- Closed spells per tier: count, mean and longest length.
SELECT subscription_tier, count(*) AS spells, avg(end_date - transaction_date) AS avg_days,
       CAST(max(end_date - transaction_date) AS INTEGER) AS max_days
FROM user_profiles
WHERE user_id IS NOT NULL AND NOT is_active AND end_date >= transaction_date
GROUP BY subscription_tier
