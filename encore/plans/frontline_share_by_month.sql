-- New-release and catalog streams per 2024 month and the new-release share.
WITH g AS (
    SELECT month(l.listen_date) AS month,
           count(*) FILTER (WHERE t.is_frontline) AS frontline_streams,
           count(*) FILTER (WHERE NOT coalesce(t.is_frontline, false)) AS catalog_streams
    FROM listens l JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0 AND year(l.listen_date) = 2024
    GROUP BY 1
)
SELECT month, frontline_streams, catalog_streams,
       (frontline_streams::HUGEINT * 2000 + frontline_streams + catalog_streams)
           // (2 * (frontline_streams + catalog_streams)) / 10.0::DOUBLE AS frontline_share_pct
FROM g
ORDER BY month
