-- A listener's first play of a track, and whether any later one was not skipped.
WITH p AS (
    SELECT DISTINCT play_id, user_id, track_id, started_at, stream_source, is_skipped FROM plays
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND started_at >= TIMESTAMP '2024-01-01'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, track_id ORDER BY started_at, play_id) AS place FROM p
), t AS (
    SELECT user_id, track_id, max(stream_source) FILTER (WHERE place = 1) AS stream_source,
           count(*) FILTER (WHERE place > 1 AND NOT is_skipped) AS later
    FROM r GROUP BY user_id, track_id
)
SELECT stream_source, count(*) AS discoveries, count(*) FILTER (WHERE later > 0) AS kept,
       100.0::DOUBLE * count(*) FILTER (WHERE later > 0) / count(*) AS kept_rate_pct
FROM t GROUP BY stream_source
