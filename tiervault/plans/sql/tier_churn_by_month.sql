-- Users lost without a next spell, and their revenue, per month and tier.
WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL),
churned AS (
  SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, * FROM k r
  WHERE end_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM k s WHERE s.user_id = r.user_id AND s.transaction_date = r.end_date AND s.rid <> r.rid))
SELECT month, subscription_tier, count(DISTINCT user_id) AS churned_users,
       CAST(round(sum(CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END), 2) AS DOUBLE) AS churned_mrr
FROM churned GROUP BY month, subscription_tier
