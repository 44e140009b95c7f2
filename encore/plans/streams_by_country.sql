-- Streams and distinct users per listener country, inner join on user.
SELECT u.country, count(*) AS streams, count(DISTINCT l.user_id) AS active_users
FROM listens l JOIN listeners u ON l.user_id = u.user_id
WHERE l.listen_duration_sec >= 0
GROUP BY u.country
