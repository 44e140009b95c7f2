-- Typed event rows of the good delivered lines.
WITH s AS (
    SELECT file_name, line_no,
           list_transform(string_split(regexp_replace(line, chr(13) || '$', ''), ','),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN f[2:length(f) - 1] ELSE f END) AS x,
           regexp_replace(line, chr(13) || '$', '') AS text
    FROM listen_drops
), d AS (
    SELECT * FROM s
    WHERE text <> ''
      AND lower(regexp_replace(array_to_string(x, ','), '^' || chr(65279), ''))
          <> 'user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber'
      AND len(x) = 10
      AND x[1] <> '' AND x[2] <> '' AND x[3] <> '' AND x[4] <> ''
), v AS (
    SELECT * FROM d
    WHERE regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(x[2], '-?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(x[3], '-?[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL
      AND regexp_full_match(x[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[4] AS DATE) IS NOT NULL
      AND (x[5] = '' OR (regexp_full_match(x[5], '-?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL))
      AND (x[7] = '' OR (regexp_full_match(x[7], '-?[0-9]+') AND TRY_CAST(x[7] AS BIGINT) IS NOT NULL))
      AND (x[8] = '' OR lower(x[8]) IN ('true', 'false'))
      AND (x[9] = '' OR lower(x[9]) IN ('true', 'false'))
      AND (x[10] = '' OR lower(x[10]) IN ('true', 'false'))
)
SELECT file_name, line_no,
       CAST(x[1] AS BIGINT) AS user_id,
       CAST(x[2] AS BIGINT) AS track_id,
       CAST(x[3] AS BIGINT) AS platform_id,
       CAST(x[4] AS DATE) AS listen_date,
       CAST(NULLIF(x[5], '') AS BIGINT) AS listen_hour,
       NULLIF(x[6], '') AS stream_source,
       CAST(NULLIF(x[7], '') AS BIGINT) AS listen_duration_sec,
       CASE WHEN x[8] = '' THEN NULL ELSE lower(x[8]) = 'true' END AS is_skipped,
       CASE WHEN x[9] = '' THEN NULL ELSE lower(x[9]) = 'true' END AS is_liked,
       CASE WHEN x[10] = '' THEN NULL ELSE lower(x[10]) = 'true' END AS is_subscriber
FROM v
