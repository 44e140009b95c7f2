-- NULL rows per required event key.
WITH c AS (
    SELECT count(*) FILTER (WHERE user_id IS NULL) AS u, count(*) FILTER (WHERE track_id IS NULL) AS t,
           count(*) FILTER (WHERE platform_id IS NULL) AS p, count(*) FILTER (WHERE listen_date IS NULL) AS d
    FROM listens
)
SELECT 'user_id' AS column_name, u AS violations, u = 0 AS passed FROM c
UNION ALL SELECT 'track_id', t, t = 0 FROM c
UNION ALL SELECT 'platform_id', p, p = 0 FROM c
UNION ALL SELECT 'listen_date', d, d = 0 FROM c
