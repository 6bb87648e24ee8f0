-- Non-blank lines of pending files that are not one JSON object.
SELECT file_path, line_no, line, arrived_at FROM landing_lines l
WHERE NOT EXISTS (SELECT 1 FROM ingested_files f WHERE f.file_path = l.file_path)
  AND NOT regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*') AND NOT (CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END)
