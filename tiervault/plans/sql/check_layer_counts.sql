-- Count reconciliation across layers.
WITH valid AS (
  SELECT * FROM (
    SELECT *,
           CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
per_user AS (SELECT user_id, count(*) FILTER (WHERE is_active) AS active FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT 'file_rows' AS "check", (SELECT count(*) FROM ingested_files f
  WHERE f.rows_written <> (SELECT count(*) FROM tier_events e WHERE e.source_file = f.file_path)) AS violations
UNION ALL SELECT 'orphan_rows', (SELECT count(*) FROM tier_events e WHERE NOT EXISTS (SELECT 1 FROM ingested_files f WHERE f.file_path = e.source_file))
UNION ALL SELECT 'no_active_row', (SELECT count(*) FROM per_user WHERE active = 0)
UNION ALL SELECT 'several_active', (SELECT count(*) FROM per_user WHERE active >= 2)
UNION ALL SELECT 'missing_users', (SELECT count(DISTINCT user_id) FROM valid v WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = v.user_id))
UNION ALL SELECT 'gold_vs_silver', abs((SELECT coalesce(sum(total_active_users), 0) FROM mrr_reporting)
                                      - (SELECT count(*) FROM user_profiles WHERE is_active AND user_id IS NOT NULL))
