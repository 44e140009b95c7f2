-- Streams, skip rate and uncapped mean completion per genre; events join every
-- catalog row of their track.
SELECT
    t.main_genre,
    count(*) AS streams,
    CASE WHEN count(l.is_skipped) > 0 THEN
        ((count(*) FILTER (WHERE l.is_skipped))::HUGEINT * 2000 + count(l.is_skipped))
            // (2 * count(l.is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
    round(round(avg(CASE WHEN t.total_duration_sec <> 0
                   THEN l.listen_duration_sec::DOUBLE / t.total_duration_sec END) * 100, 9), 1)
        AS avg_completion_pct
FROM listens l
JOIN tracks t ON l.track_id = t.track_id
WHERE l.listen_duration_sec >= 0
GROUP BY t.main_genre
ORDER BY streams DESC
