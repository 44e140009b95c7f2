-- Monthly active users and percentage change from the preceding calendar month.
WITH m AS (
    SELECT date_trunc('month', listen_date)::DATE AS month_start, count(DISTINCT user_id) AS active_users
    FROM listens
    WHERE listen_duration_sec >= 0 AND listen_date IS NOT NULL
    GROUP BY 1
)
SELECT m.month_start, m.active_users,
       CASE WHEN p.active_users > 0 THEN
           (m.active_users - p.active_users)::DOUBLE * 100 / p.active_users END AS growth_pct
FROM m LEFT JOIN m p ON p.month_start = (m.month_start - INTERVAL 1 MONTH)::DATE
ORDER BY m.month_start
