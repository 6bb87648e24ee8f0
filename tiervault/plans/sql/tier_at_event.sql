-- Each valid event with the history row valid on its day: every event against all spells of its user.
WITH valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER () AS n,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT event_id, v.user_id, event_date, v.subscription_tier AS event_tier, p.subscription_tier AS held_tier, p.transaction_date AS held_since
FROM valid v LEFT JOIN user_profiles p
  ON p.user_id = v.user_id AND p.transaction_date <= event_date AND (p.end_date IS NULL OR p.end_date > event_date)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY p.transaction_date DESC NULLS LAST, p.subscription_tier DESC NULLS LAST) = 1
