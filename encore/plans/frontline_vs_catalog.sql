-- Streams, share of all joined events and skip rate per release type; a NULL
-- release flag counts as catalog.
WITH j AS (
    SELECT CASE WHEN t.is_frontline THEN 'Frontline (new)' ELSE 'Catalog' END AS release_type,
           l.is_skipped
    FROM listens l
    JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
), g AS (
    SELECT release_type,
           count(*) AS streams,
           count(*) FILTER (WHERE is_skipped) AS skipped,
           count(is_skipped) AS known
    FROM j
    GROUP BY release_type
)
SELECT
    release_type,
    streams,
    (streams::HUGEINT * 2000 + sum(streams) OVER ()) // (2 * sum(streams) OVER ()) / 10.0::DOUBLE
        AS share_pct,
    CASE WHEN known > 0 THEN (skipped::HUGEINT * 2000 + known) // (2 * known) / 10.0::DOUBLE END
        AS skip_rate_pct
FROM g
ORDER BY streams DESC
