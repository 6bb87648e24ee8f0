-- Raw rows that can never enter the dimension, with the reason.
SELECT * EXCLUDE (event_date),
       CASE WHEN event_id IS NULL AND user_id IS NULL AND subscription_tier IS NULL AND transaction_date IS NULL
                 AND channel IS NULL THEN 'malformed'
            WHEN user_id IS NULL THEN 'null_user' ELSE 'bad_date' END AS reason
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
              THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
  FROM tier_events)
WHERE user_id IS NULL OR event_date IS NULL
