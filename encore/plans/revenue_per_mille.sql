-- Revenue in cents, active users and revenue per thousand active users.
WITH a AS (
    SELECT coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents, count(DISTINCT user_id) AS active_users
    FROM listens WHERE listen_duration_sec >= 0
)
SELECT revenue_cents, active_users,
       CASE WHEN active_users > 0 THEN revenue_cents::DOUBLE / active_users * 1000 END AS rpm
FROM a
