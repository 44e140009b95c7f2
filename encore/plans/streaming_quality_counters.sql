-- Violations of the row-level gate checks over all raw events.
WITH c AS (
    SELECT count(*) AS rows_seen,
           count(*) FILTER (WHERE user_id IS NULL) AS nu,
           count(*) FILTER (WHERE track_id IS NULL) AS nt,
           count(*) FILTER (WHERE platform_id IS NULL) AS np,
           count(*) FILTER (WHERE listen_date IS NULL) AS nd,
           count(*) FILTER (WHERE track_id IS NULL
               OR track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)) AS ft,
           count(*) FILTER (WHERE platform_id IS NULL
               OR platform_id NOT IN (SELECT platform_id FROM platforms WHERE platform_id IS NOT NULL)) AS fp,
           count(*) FILTER (WHERE listen_hour IS NULL OR listen_hour NOT BETWEEN 0 AND 23) AS hr,
           count(*) FILTER (WHERE listen_duration_sec IS NULL OR listen_duration_sec < 0) AS du,
           count(*) FILTER (WHERE stream_source IS NULL
               OR stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')) AS sa
    FROM listens
)
SELECT 'not_null_user_id' AS check_name, nu AS violations, rows_seen FROM c
UNION ALL SELECT 'not_null_track_id', nt, rows_seen FROM c
UNION ALL SELECT 'not_null_platform_id', np, rows_seen FROM c
UNION ALL SELECT 'not_null_listen_date', nd, rows_seen FROM c
UNION ALL SELECT 'track_in_tracks', ft, rows_seen FROM c
UNION ALL SELECT 'platform_in_platforms', fp, rows_seen FROM c
UNION ALL SELECT 'hour_in_range', hr, rows_seen FROM c
UNION ALL SELECT 'duration_non_negative', du, rows_seen FROM c
UNION ALL SELECT 'source_accepted', sa, rows_seen FROM c
