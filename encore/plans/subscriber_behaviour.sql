-- Distinct users, streams, streams per user and skip rate per event
-- subscriber flag.
SELECT
    is_subscriber,
    count(DISTINCT user_id) AS users,
    count(*) AS streams,
    CASE WHEN count(DISTINCT user_id) > 0 THEN
        (count(*)::HUGEINT * 20 + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id))
            / 10.0::DOUBLE END AS streams_per_user,
    CASE WHEN count(is_skipped) > 0 THEN
        ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped))
            // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct
FROM listens
WHERE listen_duration_sec >= 0
GROUP BY is_subscriber
