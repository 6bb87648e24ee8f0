-- Current subscribers per exact tier text.
SELECT subscription_tier, count(user_id) AS total_active_users
FROM user_profiles WHERE is_active GROUP BY subscription_tier
