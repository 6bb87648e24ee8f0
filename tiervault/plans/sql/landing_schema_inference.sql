-- Spark type of each top-level field over object lines.
WITH keys AS (
  SELECT file_path, line_no, line, unnest(json_keys(line)) AS field
  FROM landing_lines WHERE NOT regexp_full_match(line, '[\s\x0B\x{85}\p{Z}]*') AND (CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END)),
typed AS (
  SELECT file_path, line_no, field, json_type(json_extract(line, '$."' || field || '"')) AS t FROM keys)
SELECT field,
       CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE t <> 'NULL') = count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN count(*) FILTER (WHERE t <> 'NULL') = count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
                 AND count(*) FILTER (WHERE t = 'DOUBLE') > 0 THEN 'double'
            WHEN count(*) FILTER (WHERE t <> 'NULL') = count(*) FILTER (WHERE t = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS spark_type,
       count(DISTINCT (file_path, line_no)) AS lines_with_field
FROM typed GROUP BY field
