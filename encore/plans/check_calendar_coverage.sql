-- Non-NULL event dates absent from the calendar, with their row counts.
SELECT listen_date, count(*) AS rows
FROM listens
WHERE listen_date IS NOT NULL AND listen_date NOT IN (SELECT time_key FROM calendar_days)
GROUP BY listen_date
