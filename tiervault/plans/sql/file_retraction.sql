-- Spells that differ between the history of all events and that without the largest committed file.
WITH file AS (SELECT file_path FROM ingested_files ORDER BY rows_written DESC, file_path LIMIT 1),
valid AS (
  SELECT user_id, subscription_tier AS tier, event_id, TRY_CAST(substr(transaction_date, 1, 10) AS DATE) AS day,
         source_file = (SELECT file_path FROM file) AS retracted FROM tier_events
  WHERE user_id IS NOT NULL AND subscription_tier IS NOT NULL AND regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[T ])')),
both_sides AS (SELECT 'removed' AS side, * FROM valid UNION ALL SELECT 'added', * FROM valid WHERE NOT retracted),
days AS (
  SELECT side, user_id, day, tier FROM both_sides WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY side, user_id, day ORDER BY event_id DESC NULLS LAST, tier DESC) = 1),
starts AS (SELECT * FROM days QUALIFY lag(tier) OVER (PARTITION BY side, user_id ORDER BY day) IS DISTINCT FROM tier),
spells AS (
  SELECT side, user_id, tier, day, lead(day) OVER w IS NULL AS is_active, lead(day) OVER w AS end_date
  FROM starts WINDOW w AS (PARTITION BY side, user_id ORDER BY day))
SELECT user_id, day AS transaction_date, min(side) AS change, tier AS subscription_tier, is_active, end_date
FROM spells GROUP BY user_id, day, tier, is_active, end_date HAVING count(*) = 1
