-- Valid events per day and tier, with and without repeats.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT event_date, subscription_tier, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT user_id) AS users
FROM valid GROUP BY event_date, subscription_tier
