-- Events and skip rate per listen_hour value present, NULL and odd hours kept.
SELECT
    listen_hour,
    count(*) AS streams,
    CASE WHEN count(is_skipped) > 0 THEN
        ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped))
            // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct
FROM listens
WHERE listen_duration_sec >= 0
GROUP BY listen_hour
ORDER BY listen_hour NULLS FIRST
