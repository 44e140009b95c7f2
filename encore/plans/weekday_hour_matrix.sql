-- Streams and skip rate by day of week and hour for events in the calendar.
SELECT c.day_of_week, l.listen_hour, count(*) AS streams,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct
FROM listens l JOIN calendar_days c ON l.listen_date = c.time_key
WHERE l.listen_duration_sec >= 0
GROUP BY c.day_of_week, l.listen_hour
