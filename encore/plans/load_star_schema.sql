-- Loaded and rejected rows of each table of the star; rows without a required key are rejected.
SELECT 'dim_track' AS table_name, count(track_id) AS row_count, count(*) - count(track_id) AS rejected_count FROM tracks
UNION ALL SELECT 'dim_platform', count(platform_id), count(*) - count(platform_id) FROM platforms
UNION ALL SELECT 'dim_time', count(time_key), count(*) - count(time_key) FROM calendar_days
UNION ALL SELECT 'fct_streams', count(*) FILTER (WHERE keyed), count(*) FILTER (WHERE NOT keyed)
FROM (
    SELECT user_id IS NOT NULL AND track_id IS NOT NULL AND platform_id IS NOT NULL AND listen_date IS NOT NULL AS keyed
    FROM listens
)
