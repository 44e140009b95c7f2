-- Raw events whose track or platform key is NULL or absent from its dimension.
WITH t AS (
    SELECT count(*) AS v FROM listens l
    WHERE l.track_id IS NULL OR NOT EXISTS (SELECT 1 FROM tracks d WHERE d.track_id = l.track_id)
), p AS (
    SELECT count(*) AS v FROM listens l
    WHERE l.platform_id IS NULL OR NOT EXISTS (SELECT 1 FROM platforms d WHERE d.platform_id = l.platform_id)
)
SELECT 'track_id' AS target, v AS violations, v = 0 AS passed FROM t
UNION ALL SELECT 'platform_id', v, v = 0 FROM p
