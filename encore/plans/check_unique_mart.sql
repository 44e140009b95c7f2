-- Repeated and NULL source values in the per-source mart.
WITH m AS (
    SELECT l.stream_source FROM listens l WHERE l.listen_duration_sec >= 0 GROUP BY l.stream_source
), g AS (SELECT stream_source, count(*) AS n FROM m GROUP BY stream_source)
SELECT count(*) FILTER (WHERE stream_source IS NOT NULL AND n > 1) AS duplicated_values,
       coalesce(sum(n) FILTER (WHERE stream_source IS NULL), 0)::BIGINT AS null_rows,
       count(*) FILTER (WHERE stream_source IS NOT NULL AND n > 1) = 0
           AND coalesce(sum(n) FILTER (WHERE stream_source IS NULL), 0) = 0 AS passed
FROM g
