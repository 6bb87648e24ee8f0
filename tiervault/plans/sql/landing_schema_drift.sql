-- Undeclared fields of object lines.
WITH keys AS (
  SELECT DISTINCT file_path, line_no, arrived_at, unnest(json_keys(line)) AS field
  FROM landing_lines WHERE NOT regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*') AND (CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END))
SELECT field, count(*) AS lines, count(DISTINCT file_path) AS files, min(arrived_at) AS first_seen
FROM keys WHERE field NOT IN ('event_id', 'user_id', 'subscription_tier', 'transaction_date', 'channel')
GROUP BY field
