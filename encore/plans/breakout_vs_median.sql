-- Track-months with at least three times the track's median month (mean of
-- the two middle counts when even), top 20 by the ratio rounded to 1 dp.
WITH c AS (
    SELECT l.track_id, d.month, count(*) AS streams
    FROM listens l
    JOIN calendar_days d ON l.listen_date = d.time_key
    WHERE l.listen_duration_sec >= 0 AND l.track_id IS NOT NULL
    GROUP BY l.track_id, d.month
), s AS (
    SELECT track_id, month, streams, streams * 2 AS num,
           (median(streams) OVER (PARTITION BY track_id) * 2)::BIGINT AS den
    FROM c
)
SELECT s.track_id, t.track_title, s.month, s.streams,
       (s.num::HUGEINT * 20 + s.den) // (2 * s.den) / 10.0::DOUBLE AS spike_ratio
FROM s JOIN tracks t ON s.track_id = t.track_id
WHERE s.num >= 3 * s.den
ORDER BY spike_ratio DESC, s.track_id, s.month, t.track_title NULLS LAST
LIMIT 20
