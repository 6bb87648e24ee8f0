-- The rewritten history holds the same rows.
SELECT user_id, subscription_tier, transaction_date, is_active, end_date FROM user_profiles
