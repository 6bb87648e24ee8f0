-- Rows breaking the type-2 history laws, one row per failed check.
WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL)
SELECT user_id, subscription_tier, transaction_date, end_date, 'several_active' AS "check" FROM k
WHERE is_active AND (SELECT count(*) FROM k o WHERE o.user_id = k.user_id AND o.is_active) >= 2
UNION ALL
SELECT user_id, subscription_tier, transaction_date, end_date, 'active_with_end' FROM k WHERE is_active AND end_date IS NOT NULL
UNION ALL
SELECT user_id, subscription_tier, transaction_date, end_date, 'closed_without_end' FROM k WHERE NOT is_active AND end_date IS NULL
UNION ALL
SELECT user_id, subscription_tier, transaction_date, end_date, 'end_before_start' FROM k WHERE end_date < transaction_date
UNION ALL
SELECT user_id, subscription_tier, transaction_date, end_date, 'gap_or_overlap' FROM k
WHERE end_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k o WHERE o.user_id = k.user_id AND o.transaction_date = k.end_date AND o.rid <> k.rid)
