-- Streams, skip rate and like rate by listener country and track genre, both
-- dimensions left-joined per event.
SELECT u.country, t.main_genre, count(*) AS streams,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
       CASE WHEN count(is_liked) > 0 THEN ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked)) // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct
FROM listens l
LEFT JOIN listeners u ON l.user_id = u.user_id
LEFT JOIN tracks t ON l.track_id = t.track_id
WHERE l.listen_duration_sec >= 0
GROUP BY u.country, t.main_genre
