-- Users without an active row, with their last spell.
WITH u AS (
  SELECT user_id, count(*) AS closed_rows, max(end_date) AS last_end_date, bool_or(is_active) AS any_active
  FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id),
last AS (
  SELECT user_id, subscription_tier AS last_tier FROM user_profiles WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, end_date DESC NULLS LAST,
                                                         subscription_tier DESC NULLS LAST) = 1)
SELECT u.user_id, u.closed_rows, u.last_end_date, last.last_tier
FROM u JOIN last USING (user_id) WHERE NOT u.any_active
