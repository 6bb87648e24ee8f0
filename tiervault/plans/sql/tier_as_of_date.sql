-- Each user's tier on 2025-09-30 from the history.
SELECT user_id, subscription_tier, transaction_date AS valid_from FROM user_profiles
WHERE user_id IS NOT NULL AND transaction_date <= DATE '2025-09-30'
  AND (end_date IS NULL OR end_date > DATE '2025-09-30')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, subscription_tier DESC NULLS LAST) = 1
