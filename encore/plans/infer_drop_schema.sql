-- A type per delivered field position over ten-field data lines: the first
-- of bigint, double, boolean, date that every non-empty value satisfies.
WITH s AS (
    SELECT list_transform(string_split(regexp_replace(line, chr(13) || '$', ''), ','),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN f[2:length(f) - 1] ELSE f END) AS x,
           regexp_replace(line, chr(13) || '$', '') AS text
    FROM listen_drops
), t AS (
    SELECT x FROM s
    WHERE text <> ''
      AND lower(regexp_replace(array_to_string(x, ','), '^' || chr(65279), ''))
          <> 'user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber'
      AND len(x) = 10
), c AS (
    SELECT 1::BIGINT AS position, 'user_id' AS column_name,
           count(*) FILTER (WHERE x[1] <> '') AS filled,
           count(*) FILTER (WHERE x[1] = '') AS empty,
           count(*) FILTER (WHERE x[1] <> '' AND regexp_full_match(x[1], '-?[0-9]+') AND TRY_CAST(x[1] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[1] <> '' AND regexp_full_match(x[1], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[1] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[1] <> '' AND lower(x[1]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[1] <> '' AND regexp_full_match(x[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[1] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 2::BIGINT AS position, 'track_id' AS column_name,
           count(*) FILTER (WHERE x[2] <> '') AS filled,
           count(*) FILTER (WHERE x[2] = '') AS empty,
           count(*) FILTER (WHERE x[2] <> '' AND regexp_full_match(x[2], '-?[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[2] <> '' AND regexp_full_match(x[2], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[2] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[2] <> '' AND lower(x[2]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[2] <> '' AND regexp_full_match(x[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[2] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 3::BIGINT AS position, 'platform_id' AS column_name,
           count(*) FILTER (WHERE x[3] <> '') AS filled,
           count(*) FILTER (WHERE x[3] = '') AS empty,
           count(*) FILTER (WHERE x[3] <> '' AND regexp_full_match(x[3], '-?[0-9]+') AND TRY_CAST(x[3] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[3] <> '' AND regexp_full_match(x[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[3] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[3] <> '' AND lower(x[3]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[3] <> '' AND regexp_full_match(x[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[3] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 4::BIGINT AS position, 'listen_date' AS column_name,
           count(*) FILTER (WHERE x[4] <> '') AS filled,
           count(*) FILTER (WHERE x[4] = '') AS empty,
           count(*) FILTER (WHERE x[4] <> '' AND regexp_full_match(x[4], '-?[0-9]+') AND TRY_CAST(x[4] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[4] <> '' AND regexp_full_match(x[4], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[4] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[4] <> '' AND lower(x[4]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[4] <> '' AND regexp_full_match(x[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[4] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 5::BIGINT AS position, 'listen_hour' AS column_name,
           count(*) FILTER (WHERE x[5] <> '') AS filled,
           count(*) FILTER (WHERE x[5] = '') AS empty,
           count(*) FILTER (WHERE x[5] <> '' AND regexp_full_match(x[5], '-?[0-9]+') AND TRY_CAST(x[5] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[5] <> '' AND regexp_full_match(x[5], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[5] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[5] <> '' AND lower(x[5]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[5] <> '' AND regexp_full_match(x[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[5] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 6::BIGINT AS position, 'stream_source' AS column_name,
           count(*) FILTER (WHERE x[6] <> '') AS filled,
           count(*) FILTER (WHERE x[6] = '') AS empty,
           count(*) FILTER (WHERE x[6] <> '' AND regexp_full_match(x[6], '-?[0-9]+') AND TRY_CAST(x[6] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[6] <> '' AND regexp_full_match(x[6], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[6] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[6] <> '' AND lower(x[6]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[6] <> '' AND regexp_full_match(x[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[6] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 7::BIGINT AS position, 'listen_duration_sec' AS column_name,
           count(*) FILTER (WHERE x[7] <> '') AS filled,
           count(*) FILTER (WHERE x[7] = '') AS empty,
           count(*) FILTER (WHERE x[7] <> '' AND regexp_full_match(x[7], '-?[0-9]+') AND TRY_CAST(x[7] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[7] <> '' AND regexp_full_match(x[7], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[7] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[7] <> '' AND lower(x[7]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[7] <> '' AND regexp_full_match(x[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[7] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 8::BIGINT AS position, 'is_skipped' AS column_name,
           count(*) FILTER (WHERE x[8] <> '') AS filled,
           count(*) FILTER (WHERE x[8] = '') AS empty,
           count(*) FILTER (WHERE x[8] <> '' AND regexp_full_match(x[8], '-?[0-9]+') AND TRY_CAST(x[8] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[8] <> '' AND regexp_full_match(x[8], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[8] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[8] <> '' AND lower(x[8]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[8] <> '' AND regexp_full_match(x[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[8] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 9::BIGINT AS position, 'is_liked' AS column_name,
           count(*) FILTER (WHERE x[9] <> '') AS filled,
           count(*) FILTER (WHERE x[9] = '') AS empty,
           count(*) FILTER (WHERE x[9] <> '' AND regexp_full_match(x[9], '-?[0-9]+') AND TRY_CAST(x[9] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[9] <> '' AND regexp_full_match(x[9], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[9] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[9] <> '' AND lower(x[9]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[9] <> '' AND regexp_full_match(x[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[9] AS DATE) IS NOT NULL) AS d
    FROM t
    UNION ALL
    SELECT 10::BIGINT AS position, 'is_subscriber' AS column_name,
           count(*) FILTER (WHERE x[10] <> '') AS filled,
           count(*) FILTER (WHERE x[10] = '') AS empty,
           count(*) FILTER (WHERE x[10] <> '' AND regexp_full_match(x[10], '-?[0-9]+') AND TRY_CAST(x[10] AS BIGINT) IS NOT NULL) AS i,
           count(*) FILTER (WHERE x[10] <> '' AND regexp_full_match(x[10], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(x[10] AS DOUBLE) IS NOT NULL) AS f,
           count(*) FILTER (WHERE x[10] <> '' AND lower(x[10]) IN ('true', 'false')) AS b,
           count(*) FILTER (WHERE x[10] <> '' AND regexp_full_match(x[10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x[10] AS DATE) IS NOT NULL) AS d
    FROM t
)
SELECT position, column_name,
       CASE WHEN filled = 0 THEN 'string'
            WHEN i = filled THEN 'bigint'
            WHEN f = filled THEN 'double'
            WHEN b = filled THEN 'boolean'
            WHEN d = filled THEN 'date'
            ELSE 'string' END AS inferred_type,
       empty AS null_count
FROM c
ORDER BY position
