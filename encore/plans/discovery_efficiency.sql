-- Skip rate (1 dp) and like rate (2 dp) per discovery source over staged
-- events, rounded half away from zero in integer arithmetic.
SELECT
    stream_source,
    count(*) AS streams,
    CASE WHEN count(is_skipped) > 0 THEN
        ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped))
            // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
    CASE WHEN count(is_liked) > 0 THEN
        ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked))
            // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct
FROM listens
WHERE listen_duration_sec >= 0
GROUP BY stream_source
ORDER BY skip_rate_pct DESC NULLS LAST
