-- Each user's latest valid raw event (window form).
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
latest AS (
  SELECT user_id, event_id, subscription_tier, event_date AS transaction_date FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY event_date DESC, event_id DESC NULLS LAST, subscription_tier DESC NULLS LAST) = 1)
SELECT * FROM latest
