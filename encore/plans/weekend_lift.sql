-- Mean events per weekend calendar day over mean per weekday calendar day.
WITH d AS (
    SELECT listen_date, count(*) AS n FROM listens WHERE listen_duration_sec >= 0 GROUP BY listen_date
), c AS (
    SELECT c.is_weekend, coalesce(d.n, 0) AS n
    FROM calendar_days c LEFT JOIN d ON d.listen_date = c.time_key
), a AS (
    SELECT (sum(n) FILTER (WHERE NOT is_weekend))::DOUBLE / count(*) FILTER (WHERE NOT is_weekend) AS wd,
           (sum(n) FILTER (WHERE is_weekend))::DOUBLE / count(*) FILTER (WHERE is_weekend) AS we
    FROM c
)
SELECT wd AS weekday_per_day, we AS weekend_per_day, CASE WHEN wd <> 0 THEN we / wd END AS lift
FROM a
