-- Each event's first copy, its tier compared with every known one.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
first_copies AS (
  SELECT * FROM valid WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, source_file, user_id NULLS FIRST, subscription_tier NULLS FIRST,
                             transaction_date NULLS FIRST, channel NULLS FIRST, rescued_data NULLS FIRST) = 1),
distances AS (
  SELECT tier, name, levenshtein(lower(regexp_replace(tier, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), lower(name)) AS edits
  FROM (SELECT DISTINCT subscription_tier AS tier FROM valid WHERE subscription_tier IS NOT NULL),
       (SELECT unnest(['Basic', 'Premium', 'Ultra', 'Trial']) AS name)),
repaired AS (
  SELECT tier, min(name) AS name FROM distances d
  WHERE edits <= 2 AND edits = (SELECT min(edits) FROM distances WHERE tier = d.tier)
  GROUP BY tier HAVING count(*) = 1),
promoted AS (SELECT *, CASE WHEN json_valid(rescued_data) THEN rescued_data END AS fields FROM first_copies)
SELECT event_id, regexp_replace(user_id, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS account, event_date,
       name AS subscription_tier, subscription_tier AS raw_tier, channel,
       CASE WHEN json_type(fields, '$.promo_code') = 'VARCHAR' THEN fields ->> '$.promo_code' END AS promo_code,
       CASE WHEN json_type(fields, '$.coupon_pct') IN ('UBIGINT', 'BIGINT') THEN try_cast(fields ->> '$.coupon_pct' AS BIGINT) END AS coupon_pct
FROM promoted LEFT JOIN repaired ON tier = subscription_tier
