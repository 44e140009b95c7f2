-- Staged events left-joined to every catalog row, with the capped share of the
-- track heard and the three-valued engaged flag.
WITH e AS (
    SELECT l.*, l.listen_duration_sec::DOUBLE / NULLIF(t.total_duration_sec, 0) AS r
    FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
)
SELECT user_id, track_id, platform_id, listen_date, listen_hour, stream_source, listen_duration_sec,
       is_skipped, is_liked, is_subscriber,
       CASE WHEN r > 1 THEN 1.0::DOUBLE ELSE r END AS completion_ratio,
       (NOT is_skipped) AND (r > 0.5) AS is_engaged_stream
FROM e
