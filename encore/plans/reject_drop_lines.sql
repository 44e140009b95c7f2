-- Delivered data lines that fail parsing, with the first failing rule.
WITH s AS (
    SELECT file_name, line_no, line,
           list_transform(string_split(regexp_replace(line, chr(13) || '$', ''), ','),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN f[2:length(f) - 1] ELSE f END) AS x,
           regexp_replace(line, chr(13) || '$', '') AS text
    FROM listen_drops
), d AS (
    SELECT * FROM s
    WHERE text <> ''
      AND lower(regexp_replace(array_to_string(x, ','), '^' || chr(65279), ''))
          <> 'user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber'
), r AS (
    SELECT file_name, line_no, line,
           CASE
               WHEN len(x) <> 10 THEN 'field_count'
               WHEN x[1] = '' OR x[2] = '' OR x[3] = '' OR x[4] = '' THEN 'missing_required'
               WHEN NOT (regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL)
                 OR NOT (regexp_full_match(x[2], '-?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL)
                 OR NOT (regexp_full_match(x[3], '-?[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL)
                 OR NOT (regexp_full_match(x[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[4] AS DATE) IS NOT NULL)
                 OR NOT (x[5] = '' OR (regexp_full_match(x[5], '-?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL))
                 OR NOT (x[7] = '' OR (regexp_full_match(x[7], '-?[0-9]+') AND TRY_CAST(x[7] AS BIGINT) IS NOT NULL))
                 OR NOT (x[8] = '' OR lower(x[8]) IN ('true', 'false'))
                 OR NOT (x[9] = '' OR lower(x[9]) IN ('true', 'false'))
                 OR NOT (x[10] = '' OR lower(x[10]) IN ('true', 'false')) THEN 'bad_value'
           END AS reason
    FROM d
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
