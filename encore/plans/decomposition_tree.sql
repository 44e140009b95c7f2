-- Rollup of staged events by source, genre and platform name with shares of
-- the parent node and ranks among siblings.
WITH j AS (
    SELECT l.stream_source, t.main_genre, p.service_name
    FROM listens l
    LEFT JOIN tracks t ON l.track_id = t.track_id
    LEFT JOIN platforms p ON l.platform_id = p.platform_id
    WHERE l.listen_duration_sec >= 0
), r AS (
    SELECT stream_source, main_genre, service_name, count(*) AS value,
           3 - (GROUPING(stream_source) + GROUPING(main_genre) + GROUPING(service_name)) AS depth
    FROM j
    GROUP BY ROLLUP (stream_source, main_genre, service_name)
)
SELECT depth::BIGINT AS depth, stream_source, main_genre, service_name, value,
       value::DOUBLE / sum(value) OVER (PARTITION BY depth,
           CASE WHEN depth >= 2 THEN stream_source END, CASE WHEN depth >= 3 THEN main_genre END)
           AS share_of_parent,
       rank() OVER (PARTITION BY depth,
           CASE WHEN depth >= 2 THEN stream_source END, CASE WHEN depth >= 3 THEN main_genre END
           ORDER BY value DESC) AS sibling_rank
FROM r
WHERE value > 0
