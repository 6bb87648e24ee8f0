-- The dimension after two refreshes with the same raw events.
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
                             ORDER BY event_date DESC, event_id DESC NULLS LAST, subscription_tier DESC NULLS LAST) = 1),
r1_j AS (
  SELECT d.*, l.subscription_tier AS l_tier, l.transaction_date AS l_date,
         coalesce(d.is_active AND d.subscription_tier IS NOT NULL AND l.subscription_tier IS NOT NULL
                  AND d.subscription_tier <> l.subscription_tier, false) AS changed
  FROM user_profiles d LEFT JOIN latest l ON d.user_id = l.user_id),
r1 AS (
  SELECT user_id, subscription_tier, transaction_date,
         CASE WHEN changed THEN false ELSE is_active END AS is_active,
         CASE WHEN changed THEN l_date ELSE end_date END AS end_date
  FROM r1_j
  UNION ALL
  SELECT l.user_id, l.subscription_tier, l.transaction_date, true, CAST(NULL AS DATE)
  FROM latest l
  WHERE EXISTS (SELECT 1 FROM r1_j j WHERE j.user_id = l.user_id AND j.changed)
     OR NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = l.user_id)),
r2_j AS (
  SELECT d.*, l.subscription_tier AS l_tier, l.transaction_date AS l_date,
         coalesce(d.is_active AND d.subscription_tier IS NOT NULL AND l.subscription_tier IS NOT NULL
                  AND d.subscription_tier <> l.subscription_tier, false) AS changed
  FROM r1 d LEFT JOIN latest l ON d.user_id = l.user_id),
r2 AS (
  SELECT user_id, subscription_tier, transaction_date,
         CASE WHEN changed THEN false ELSE is_active END AS is_active,
         CASE WHEN changed THEN l_date ELSE end_date END AS end_date
  FROM r2_j
  UNION ALL
  SELECT l.user_id, l.subscription_tier, l.transaction_date, true, CAST(NULL AS DATE)
  FROM latest l
  WHERE EXISTS (SELECT 1 FROM r2_j j WHERE j.user_id = l.user_id AND j.changed)
     OR NOT EXISTS (SELECT 1 FROM r1 p WHERE p.user_id = l.user_id))
SELECT * FROM r2
