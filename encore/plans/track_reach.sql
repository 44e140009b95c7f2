-- Streams, distinct listeners and streams per listener per track.
SELECT track_id, count(*) AS streams, count(DISTINCT user_id) AS listeners,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*)::DOUBLE / count(DISTINCT user_id) END
           AS streams_per_listener
FROM listens
WHERE listen_duration_sec >= 0 AND track_id IS NOT NULL
GROUP BY track_id
