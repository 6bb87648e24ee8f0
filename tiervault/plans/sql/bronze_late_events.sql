-- Valid rows ingested after a newer event of the same user.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT a.event_id, a.user_id, a.event_date AS transaction_date, a.ingested_at,
       CAST((SELECT max(b.event_date) FROM valid b WHERE b.user_id = a.user_id AND b.ingested_at < a.ingested_at)
            - a.event_date AS INTEGER) AS days_late
FROM valid a
WHERE EXISTS (SELECT 1 FROM valid b WHERE b.user_id = a.user_id AND b.event_date > a.event_date
              AND b.ingested_at < a.ingested_at)
