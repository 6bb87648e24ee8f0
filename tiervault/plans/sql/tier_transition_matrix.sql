-- Tier moves per month, one per pair of rows.
WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL),
moves AS (
  SELECT CAST(date_trunc('month', r.end_date) AS DATE) AS change_month,
         r.subscription_tier AS from_tier, s.subscription_tier AS to_tier
  FROM k r JOIN k s ON r.user_id = s.user_id AND s.transaction_date = r.end_date AND r.rid <> s.rid
  WHERE r.end_date IS NOT NULL)
SELECT change_month, from_tier, to_tier, count(*) AS moves FROM moves GROUP BY ALL
