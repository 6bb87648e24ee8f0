-- Month-end revenue per tier by all events against the recorded history.
WITH valid AS (
  SELECT user_id, subscription_tier AS tier, event_id, TRY_CAST(substr(transaction_date, 1, 10) AS DATE) AS day FROM tier_events
  WHERE user_id IS NOT NULL AND subscription_tier IS NOT NULL AND regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')),
days AS (
  SELECT user_id, day, tier FROM valid WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY event_id DESC NULLS LAST, tier DESC) = 1),
starts AS (SELECT * FROM days QUALIFY lag(tier) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM tier),
rows AS (
  SELECT 1 AS restated, tier, day AS begins, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS ends FROM starts
  UNION ALL SELECT 0, subscription_tier, transaction_date, end_date FROM user_profiles WHERE user_id IS NOT NULL),
months AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(begins)), max(begins), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM rows),
counts AS (
  SELECT month_end, tier, sum(restated) AS restated, sum(1 - restated) AS recorded,
         CASE tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END AS price
  FROM months JOIN rows ON begins <= month_end AND (ends IS NULL OR ends > month_end) GROUP BY month_end, tier)
SELECT month_end, tier AS subscription_tier, restated AS restated_users, recorded AS recorded_users,
       CAST(restated * price AS DOUBLE) AS restated_mrr, CAST(recorded * price AS DOUBLE) AS recorded_mrr,
       CAST((restated - recorded) * price AS DOUBLE) AS difference
FROM counts
