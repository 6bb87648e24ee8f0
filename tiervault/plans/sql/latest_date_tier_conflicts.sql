-- Users naming several tiers on their latest day, and the tie-break winner.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
last AS (
  SELECT * FROM valid
  QUALIFY event_date = max(event_date) OVER (PARTITION BY user_id)),
winners AS (
  SELECT user_id, subscription_tier AS winner FROM last
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC NULLS LAST, subscription_tier DESC NULLS LAST) = 1)
SELECT l.user_id, max(l.event_date) AS latest_date, count(DISTINCT l.subscription_tier) AS tiers, any_value(w.winner) AS winner
FROM last l JOIN winners w USING (user_id)
GROUP BY l.user_id HAVING count(DISTINCT l.subscription_tier) >= 2
