-- Every user's spells from all valid events with a tier, one tier per event day.
WITH valid AS (
  SELECT user_id, subscription_tier AS tier, event_id, TRY_CAST(substr(transaction_date, 1, 10) AS DATE) AS day FROM tier_events
  WHERE user_id IS NOT NULL AND subscription_tier IS NOT NULL AND regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')),
days AS (
  SELECT user_id, day, tier FROM valid WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY event_id DESC NULLS LAST, tier DESC) = 1),
starts AS (SELECT * FROM days QUALIFY lag(tier) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM tier)
SELECT user_id, tier AS subscription_tier, day AS transaction_date,
       lead(day) OVER w IS NULL AS is_active, lead(day) OVER w AS end_date
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY day)
