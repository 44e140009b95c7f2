-- Track-months with at least three times the track's mean month over staged
-- events dated in the calendar; unrounded ratio, no limit.
WITH c AS (
    SELECT l.track_id, d.month, count(*) AS streams
    FROM listens l JOIN calendar_days d ON l.listen_date = d.time_key
    WHERE l.listen_duration_sec >= 0 AND l.track_id IS NOT NULL
    GROUP BY l.track_id, d.month
), s AS (
    SELECT track_id, month, streams,
           count(*) OVER (PARTITION BY track_id) AS n,
           sum(streams) OVER (PARTITION BY track_id) AS total
    FROM c
)
SELECT track_id, month, streams, streams / (total::DOUBLE / n) AS spike_ratio
FROM s
WHERE streams * n >= 3 * total
