-- Staged events per calendar day, zero for days without events.
SELECT c.time_key AS period, count(l.listen_date) AS streams
FROM calendar_days c
LEFT JOIN listens l ON l.listen_date = c.time_key AND l.listen_duration_sec >= 0
GROUP BY c.time_key
ORDER BY period
