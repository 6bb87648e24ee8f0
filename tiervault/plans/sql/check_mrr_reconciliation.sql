-- Recomputed revenue per tier against the published report.
WITH e AS (
  SELECT subscription_tier, count(user_id) AS users,
         CAST(round(count(user_id) * CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 2) AS DOUBLE) AS mrr
  FROM user_profiles WHERE is_active GROUP BY subscription_tier)
SELECT CASE WHEN e.users IS NOT NULL THEN e.subscription_tier ELSE r.subscription_tier END AS subscription_tier,
       e.users AS expected_users, r.total_active_users AS reported_users,
       e.mrr AS expected_mrr, r.total_mrr AS reported_mrr,
       coalesce(e.users = r.total_active_users AND round(e.mrr, 2) = round(r.total_mrr, 2), false) AS matches
FROM e FULL OUTER JOIN mrr_reporting r ON e.subscription_tier IS NOT DISTINCT FROM r.subscription_tier
