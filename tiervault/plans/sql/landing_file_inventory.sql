-- Line counts by kind per landing file.
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*')) AS blank_lines,
       count(*) FILTER (WHERE NOT regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*') AND (CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END)) AS object_lines,
       count(*) FILTER (WHERE NOT regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*') AND NOT (CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END)) AS malformed_lines,
       EXISTS (SELECT 1 FROM ingested_files f WHERE f.file_path = l.file_path) AS already_committed,
       max(arrived_at) AS arrived_at
FROM landing_lines l GROUP BY file_path
