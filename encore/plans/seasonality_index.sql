-- Events per calendar day of each month against the median of the twelve
-- monthly figures (mean of the 6th and 7th smallest).
WITH d AS (
    SELECT listen_date, count(*) AS n FROM listens WHERE listen_duration_sec >= 0 GROUP BY listen_date
), m AS (
    SELECT c.month, coalesce(sum(d.n), 0) AS streams, count(*) AS days
    FROM calendar_days c LEFT JOIN d ON d.listen_date = c.time_key
    GROUP BY c.month
), s AS (
    SELECT month, streams::DOUBLE / days AS spd,
           row_number() OVER (ORDER BY streams::DOUBLE / days, month) AS pos,
           count(*) OVER () AS n
    FROM m
), med AS (
    SELECT (max(spd) FILTER (WHERE pos = (n + 1) // 2) + max(spd) FILTER (WHERE pos = n // 2 + 1)) / 2
        AS median
    FROM s
)
SELECT s.month, s.spd AS streams_per_day,
       CASE WHEN med.median <> 0 THEN s.spd / med.median END AS seasonal_index
FROM s, med
ORDER BY s.month
