-- Active users of staged events over distinct signed-up users.
WITH a AS (SELECT count(DISTINCT user_id) AS active_users FROM listens WHERE listen_duration_sec >= 0),
     s AS (SELECT count(DISTINCT user_id) AS signed_up_users FROM listeners)
SELECT active_users, signed_up_users,
       CASE WHEN signed_up_users > 0 THEN active_users::DOUBLE / signed_up_users END AS retention_rate
FROM a, s
