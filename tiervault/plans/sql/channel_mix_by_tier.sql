-- Share of distinct valid events per channel within each tier.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
t AS (SELECT subscription_tier, count(DISTINCT event_id) AS n FROM valid GROUP BY subscription_tier)
SELECT v.subscription_tier, v.channel, count(DISTINCT v.event_id) AS events,
       count(DISTINCT v.event_id) / any_value(t.n) AS share
FROM valid v JOIN t ON v.subscription_tier IS NOT DISTINCT FROM t.subscription_tier
GROUP BY v.subscription_tier, v.channel
