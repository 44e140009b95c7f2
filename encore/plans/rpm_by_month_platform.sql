-- Revenue, users and revenue per thousand users per 2024 month and platform.
SELECT month(l.listen_date) AS month, l.platform_id,
       coalesce(sum(l.revenue_cents), 0)::BIGINT AS revenue_cents,
       count(DISTINCT l.user_id) AS active_users,
       CASE WHEN count(DISTINCT l.user_id) > 0 THEN
           coalesce(sum(l.revenue_cents), 0)::DOUBLE / count(DISTINCT l.user_id) * 1000 END AS rpm
FROM listens l JOIN platforms p ON l.platform_id = p.platform_id
WHERE l.listen_duration_sec >= 0 AND year(l.listen_date) = 2024
GROUP BY 1, 2
