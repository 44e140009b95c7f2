-- Per-source KPIs over the enriched fact: staged events left-joined to every
-- catalog row, completion capped at 1, engaged = not skipped and over half.
WITH e AS (
    SELECT l.stream_source, l.is_skipped, l.is_liked,
           l.listen_duration_sec::DOUBLE / NULLIF(t.total_duration_sec, 0) AS r
    FROM listens l
    LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
), f AS (
    SELECT stream_source, is_skipped, is_liked,
           CASE WHEN r > 1 THEN 1.0::DOUBLE ELSE r END AS completion_ratio,
           (NOT is_skipped) AND (r > 0.5) AS is_engaged_stream
    FROM e
)
SELECT
    stream_source,
    count(*) AS streams,
    CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
    CASE WHEN count(is_engaged_stream) > 0 THEN
        ((count(*) FILTER (WHERE is_engaged_stream))::HUGEINT * 2000 + count(is_engaged_stream))
            // (2 * count(is_engaged_stream)) / 10.0::DOUBLE END AS engaged_rate_pct,
    round(round(avg(completion_ratio) * 100, 9), 1) AS avg_completion_pct,
    CASE WHEN count(is_liked) > 0 THEN ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked)) // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct
FROM f
GROUP BY stream_source
