-- Each genre's streams and share (1 dp) of the month's joined staged events,
-- for every month.
WITH g AS (
    SELECT date_trunc('month', l.listen_date)::DATE AS month_start, t.main_genre, count(*) AS streams
    FROM listens l JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0 AND l.listen_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, main_genre, streams,
       (streams::HUGEINT * 2000 + sum(streams) OVER (PARTITION BY month_start))
           // (2 * sum(streams) OVER (PARTITION BY month_start)) / 10.0::DOUBLE AS share_pct
FROM g
