-- Row counts of the four models: staged events, the catalog, the enriched
-- fact (left join to every catalog row) and the per-source mart.
SELECT 'stg_streams' AS model, 'view' AS kind, count(*) AS row_count
FROM listens WHERE listen_duration_sec >= 0
UNION ALL
SELECT 'stg_tracks', 'view', count(*) FROM tracks
UNION ALL
SELECT 'fct_streams', 'table', count(*)
FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id WHERE l.listen_duration_sec >= 0
UNION ALL
SELECT 'mart_discovery_efficiency', 'table', count(DISTINCT coalesce(stream_source, chr(1) || 'null'))
FROM listens WHERE listen_duration_sec >= 0
