-- Enriched events per source and completion decile (1.0 for a full listen).
WITH e AS (
    SELECT l.stream_source,
           l.listen_duration_sec::DOUBLE / NULLIF(t.total_duration_sec, 0) AS r
    FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
)
SELECT stream_source,
       CASE WHEN r IS NULL THEN NULL WHEN r >= 1 THEN 1.0::DOUBLE ELSE floor(r * 10) / 10 END AS bucket,
       count(*) AS streams
FROM e
GROUP BY 1, 2
