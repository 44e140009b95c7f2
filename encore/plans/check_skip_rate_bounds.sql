-- Overall skip fraction of raw events and whether it lies in [0.15, 0.45].
WITH r AS (
    SELECT CASE WHEN count(is_skipped) > 0 THEN
               (count(*) FILTER (WHERE is_skipped))::DOUBLE / count(is_skipped) END AS skip_rate
    FROM listens
)
SELECT skip_rate, coalesce(skip_rate BETWEEN 0.15 AND 0.45, false) AS passed FROM r
