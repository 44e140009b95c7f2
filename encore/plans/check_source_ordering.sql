-- Algorithmic against editorial skip fraction; no row if either has no rows.
WITH r AS (
    SELECT count(*) FILTER (WHERE stream_source = 'Algorithmic') AS a_rows,
           count(*) FILTER (WHERE stream_source = 'Editorial') AS e_rows,
           CASE WHEN count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic') > 0 THEN
               (count(*) FILTER (WHERE stream_source = 'Algorithmic' AND is_skipped))::DOUBLE
               / count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic') END AS a,
           CASE WHEN count(is_skipped) FILTER (WHERE stream_source = 'Editorial') > 0 THEN
               (count(*) FILTER (WHERE stream_source = 'Editorial' AND is_skipped))::DOUBLE
               / count(is_skipped) FILTER (WHERE stream_source = 'Editorial') END AS e
    FROM listens
)
SELECT a AS algorithmic_skip_rate, e AS editorial_skip_rate, coalesce(a > e, false) AS passed
FROM r WHERE a_rows > 0 AND e_rows > 0
