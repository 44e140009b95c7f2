-- Streams and exact distinct users per event date over staged events.
SELECT listen_date, count(*) AS streams, count(DISTINCT user_id) AS active_users
FROM listens
WHERE listen_duration_sec >= 0 AND listen_date IS NOT NULL
GROUP BY listen_date
