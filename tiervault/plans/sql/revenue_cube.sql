-- Active subscribers and revenue for every combination of tier, channel and sign-up month, with all subtotals.
WITH valid AS (
  SELECT user_id, event_id, channel, TRY_CAST(substr(transaction_date, 1, 10) AS DATE) AS day FROM tier_events
  WHERE user_id IS NOT NULL AND channel IS NOT NULL AND regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')),
channels AS (
  SELECT user_id, channel FROM valid WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day, event_id NULLS FIRST, channel) = 1),
months AS (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS signup_month FROM user_profiles GROUP BY user_id),
subscribers AS (
  SELECT subscription_tier, channel, signup_month,
         (CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0 END)::DECIMAL(12, 2) AS price
  FROM user_profiles JOIN months USING (user_id) LEFT JOIN channels USING (user_id) WHERE is_active)
SELECT concat_ws(',', CASE WHEN grouping(subscription_tier) = 1 THEN 'subscription_tier' END,
                 CASE WHEN grouping(channel) = 1 THEN 'channel' END, CASE WHEN grouping(signup_month) = 1 THEN 'signup_month' END) AS summed_over,
       subscription_tier, channel, signup_month, count(*) AS total_active_users, round(sum(price), 2)::DOUBLE AS total_mrr
FROM subscribers GROUP BY CUBE (subscription_tier, channel, signup_month)
