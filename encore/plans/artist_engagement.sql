-- Tracks played, streams, listeners, skip and like rates per artist over
-- staged events joined to every catalog row.
SELECT t.artist_id, count(DISTINCT l.track_id) AS tracks_played, count(*) AS streams,
       count(DISTINCT l.user_id) AS listeners,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
       CASE WHEN count(is_liked) > 0 THEN ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked)) // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct
FROM listens l JOIN tracks t ON l.track_id = t.track_id
WHERE l.listen_duration_sec >= 0
GROUP BY t.artist_id
