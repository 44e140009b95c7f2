-- Stage statuses of the nightly run: the gate, then the load (NULL required
-- keys fail it), then the model tests; a stage after a failure is skipped.
WITH gate AS (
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
), tests AS (
    WITH f AS (
        SELECT l.user_id, l.track_id, l.stream_source,
               (NOT l.is_skipped) AND (l.listen_duration_sec::DOUBLE / NULLIF(t.total_duration_sec, 0) > 0.5)
                   AS is_engaged_stream
        FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
        WHERE l.listen_duration_sec >= 0
    ), m AS (
        SELECT stream_source,
               CASE WHEN count(is_skipped) > 0 THEN 1 END AS skip_rate_pct
        FROM listens WHERE listen_duration_sec >= 0 GROUP BY stream_source
    ), r AS (
        SELECT 'not_null_fct_user_id' AS test_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM f
        UNION ALL SELECT 'not_null_fct_track_id', count(*) FILTER (WHERE track_id IS NULL) FROM f
        UNION ALL SELECT 'not_null_fct_is_engaged_stream', count(*) FILTER (WHERE is_engaged_stream IS NULL) FROM f
        UNION ALL SELECT 'relationships_fct_track_id', count(*) FROM f
            WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)
        UNION ALL SELECT 'accepted_values_fct_stream_source', count(DISTINCT stream_source) FROM f
            WHERE stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')
        UNION ALL SELECT 'not_null_mart_stream_source', count(*) FILTER (WHERE stream_source IS NULL) FROM m
        UNION ALL SELECT 'not_null_mart_skip_rate_pct', count(*) FILTER (WHERE skip_rate_pct IS NULL) FROM m
        UNION ALL SELECT 'unique_mart_stream_source', count(*) FROM (
            SELECT stream_source FROM m WHERE stream_source IS NOT NULL GROUP BY stream_source HAVING count(*) > 1)
    )
    SELECT test_name, failures::BIGINT AS failures, failures = 0 AS passed FROM r
), flags AS (
    SELECT
        (SELECT count(*) FROM gate WHERE NOT passed) > 0 AS gate_failed,
        (SELECT count(*) FROM listens WHERE user_id IS NULL OR track_id IS NULL OR platform_id IS NULL
             OR listen_date IS NULL)
            + (SELECT count(*) FROM tracks WHERE track_id IS NULL)
            + (SELECT count(*) FROM platforms WHERE platform_id IS NULL)
            + (SELECT count(*) FROM calendar_days WHERE time_key IS NULL) > 0 AS load_failed,
        (SELECT count(*) FROM tests WHERE NOT passed) > 0 AS build_failed
)
SELECT 'validate' AS stage, CASE WHEN gate_failed THEN 'failed' ELSE 'passed' END AS status FROM flags
UNION ALL
SELECT 'load', CASE WHEN gate_failed THEN 'skipped' WHEN load_failed THEN 'failed' ELSE 'passed' END FROM flags
UNION ALL
SELECT 'build', CASE WHEN gate_failed OR load_failed THEN 'skipped' WHEN build_failed THEN 'failed' ELSE 'passed' END
FROM flags
