-- Share of each 2024 month's active users (months 1-11) with no event in the
-- following month.
WITH a AS (
    SELECT DISTINCT user_id, month(listen_date) AS m
    FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND year(listen_date) = 2024
)
SELECT a.m AS month, count(*) AS active_users,
       count(*) FILTER (WHERE n.user_id IS NULL) AS churned_users,
       (count(*) FILTER (WHERE n.user_id IS NULL))::DOUBLE / count(*) AS churn_rate
FROM a LEFT JOIN a n ON n.user_id = a.user_id AND n.m = a.m + 1
WHERE a.m <= 11
GROUP BY a.m
ORDER BY month
