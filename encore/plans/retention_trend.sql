-- Monthly active users over all distinct signed-up users.
WITH m AS (
    SELECT date_trunc('month', listen_date)::DATE AS month_start, count(DISTINCT user_id) AS active_users
    FROM listens
    WHERE listen_duration_sec >= 0 AND listen_date IS NOT NULL
    GROUP BY 1
), s AS (SELECT count(DISTINCT user_id) AS signed_up_users FROM listeners)
SELECT month_start, active_users, signed_up_users,
       CASE WHEN signed_up_users > 0 THEN active_users::DOUBLE / signed_up_users END AS retention_rate
FROM m, s
ORDER BY month_start
