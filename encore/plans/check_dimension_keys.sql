-- Repeated, conflicting (rows differ, NULL equal to NULL) and NULL keys of
-- each dimension.
WITH t AS (
    SELECT track_id AS k, count(*) AS n,
           count(DISTINCT (track_title, artist_id, main_genre, total_duration_sec, is_frontline)) AS v
    FROM tracks GROUP BY track_id
), p AS (
    SELECT platform_id AS k, count(*) AS n, count(DISTINCT (service_name,)) AS v FROM platforms GROUP BY platform_id
), c AS (
    SELECT time_key AS k, count(*) AS n, count(DISTINCT (year, month, day_of_week, is_weekend)) AS v
    FROM calendar_days GROUP BY time_key
), u AS (
    SELECT user_id AS k, count(*) AS n, count(DISTINCT (country, signup_date)) AS v FROM listeners GROUP BY user_id
), s AS (
    SELECT 'tracks.track_id' AS target, * FROM t
    UNION ALL SELECT 'platforms.platform_id', * FROM p
    UNION ALL SELECT 'calendar_days.time_key', CAST(k AS VARCHAR), n, v FROM c
    UNION ALL SELECT 'listeners.user_id', * FROM u
)
SELECT target,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AND count(*) FILTER (WHERE k IS NOT NULL AND v > 1) = 0
           AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS passed
FROM s
GROUP BY target
