-- Failures of the eight declared model tests.
WITH f AS (
    SELECT l.user_id, l.track_id, l.stream_source,
           (NOT l.is_skipped) AND (l.listen_duration_sec::DOUBLE / NULLIF(t.total_duration_sec, 0) > 0.5)
               AS is_engaged_stream
    FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
), m AS (
    SELECT stream_source,
           CASE WHEN count(is_skipped) > 0 THEN 1 END AS skip_rate_pct
    FROM listens WHERE listen_duration_sec >= 0 GROUP BY stream_source
), r AS (
    SELECT 'not_null_fct_user_id' AS test_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM f
    UNION ALL SELECT 'not_null_fct_track_id', count(*) FILTER (WHERE track_id IS NULL) FROM f
    UNION ALL SELECT 'not_null_fct_is_engaged_stream', count(*) FILTER (WHERE is_engaged_stream IS NULL) FROM f
    UNION ALL SELECT 'relationships_fct_track_id', count(*) FROM f
        WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)
    UNION ALL SELECT 'accepted_values_fct_stream_source', count(DISTINCT stream_source) FROM f
        WHERE stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')
    UNION ALL SELECT 'not_null_mart_stream_source', count(*) FILTER (WHERE stream_source IS NULL) FROM m
    UNION ALL SELECT 'not_null_mart_skip_rate_pct', count(*) FILTER (WHERE skip_rate_pct IS NULL) FROM m
    UNION ALL SELECT 'unique_mart_stream_source', count(*) FROM (
        SELECT stream_source FROM m WHERE stream_source IS NOT NULL GROUP BY stream_source HAVING count(*) > 1)
)
SELECT test_name, failures::BIGINT AS failures, failures = 0 AS passed FROM r
