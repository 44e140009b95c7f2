-- Weekday, weekend and total events per calendar month number, for events
-- whose date is in the calendar.
SELECT
    d.month,
    (count(*) FILTER (WHERE NOT d.is_weekend))::BIGINT AS weekday_streams,
    (count(*) FILTER (WHERE d.is_weekend))::BIGINT AS weekend_streams,
    count(*)::BIGINT AS total_streams
FROM listens l
JOIN calendar_days d ON l.listen_date = d.time_key
WHERE l.listen_duration_sec >= 0
GROUP BY d.month
ORDER BY d.month
