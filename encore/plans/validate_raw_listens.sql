-- Violations of every gate check over the raw event table.
WITH c AS (
    SELECT count(*) AS rows,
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
               OR stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')) AS sa,
           (count(*) FILTER (WHERE is_skipped))::DOUBLE / NULLIF(count(is_skipped), 0) AS sr,
           count(*) FILTER (WHERE stream_source = 'Algorithmic') AS a_rows,
           count(*) FILTER (WHERE stream_source = 'Editorial') AS e_rows,
           (count(*) FILTER (WHERE stream_source = 'Algorithmic' AND is_skipped))::DOUBLE
               / NULLIF(count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic'), 0) AS ar,
           (count(*) FILTER (WHERE stream_source = 'Editorial' AND is_skipped))::DOUBLE
               / NULLIF(count(is_skipped) FILTER (WHERE stream_source = 'Editorial'), 0) AS er
    FROM listens
), r AS (
    SELECT 'columns_present' AS check_name, 0::BIGINT AS violations FROM c
    UNION ALL SELECT 'non_empty', CASE WHEN rows = 0 THEN 1 ELSE 0 END FROM c
    UNION ALL SELECT 'not_null_user_id', nu FROM c
    UNION ALL SELECT 'not_null_track_id', nt FROM c
    UNION ALL SELECT 'not_null_platform_id', np FROM c
    UNION ALL SELECT 'not_null_listen_date', nd FROM c
    UNION ALL SELECT 'track_in_tracks', ft FROM c
    UNION ALL SELECT 'platform_in_platforms', fp FROM c
    UNION ALL SELECT 'hour_in_range', hr FROM c
    UNION ALL SELECT 'duration_non_negative', du FROM c
    UNION ALL SELECT 'source_accepted', sa FROM c
    UNION ALL SELECT 'skip_rate_plausible', CASE WHEN coalesce(sr BETWEEN 0.15 AND 0.45, false) THEN 0 ELSE 1 END FROM c
    UNION ALL SELECT 'algorithmic_above_editorial', CASE WHEN coalesce(ar > er, false) THEN 0 ELSE 1 END
        FROM c WHERE a_rows > 0 AND e_rows > 0
)
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM r
