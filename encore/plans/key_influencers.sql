-- Skip rate per factor level against the rest of the factor's rows; levels
-- with at least 100 events.
WITH e AS (
    SELECT l.stream_source, l.platform_id, l.listen_hour, l.is_subscriber, t.main_genre, l.is_skipped
    FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0 AND l.is_skipped IS NOT NULL
), u AS (
    SELECT 'stream_source' AS factor, stream_source AS level, is_skipped FROM e
    UNION ALL SELECT 'platform_id', CAST(platform_id AS VARCHAR), is_skipped FROM e
    UNION ALL SELECT 'listen_hour', CAST(listen_hour AS VARCHAR), is_skipped FROM e
    UNION ALL SELECT 'is_subscriber', CAST(is_subscriber AS VARCHAR), is_skipped FROM e
    UNION ALL SELECT 'main_genre', main_genre, is_skipped FROM e
), g AS (
    SELECT factor, level, count(*) AS streams, count(*) FILTER (WHERE is_skipped) AS hits
    FROM u GROUP BY factor, level
), w AS (
    SELECT factor, level, streams, hits,
           sum(streams) OVER (PARTITION BY factor) - streams AS other_n,
           sum(hits) OVER (PARTITION BY factor) - hits AS other_hits
    FROM g
)
SELECT factor, level, streams,
       hits::DOUBLE / streams AS rate,
       CASE WHEN other_n > 0 THEN other_hits::DOUBLE / other_n END AS rate_elsewhere,
       CASE WHEN other_n > 0 AND other_hits > 0 THEN (hits::DOUBLE / streams) / (other_hits::DOUBLE / other_n) END
           AS lift
FROM w
WHERE streams >= 100
