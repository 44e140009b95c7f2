-- Each month's active listeners split into new (no earlier month), retained
-- (active the month before) and resurrected (active earlier, not the month
-- before), with the previous month's listeners who churned.
WITH a AS (
    SELECT DISTINCT user_id, date_trunc('month', listen_date)::DATE AS m
    FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL
), f AS (
    SELECT user_id, min(m) AS first_m FROM a GROUP BY user_id
), cur AS (
    SELECT a.m AS month_start,
           count(*) AS active_users,
           count(*) FILTER (WHERE f.first_m = a.m) AS new_users,
           count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained_users,
           count(*) FILTER (WHERE f.first_m < a.m AND p.user_id IS NULL) AS resurrected_users
    FROM a
    JOIN f ON f.user_id = a.user_id
    LEFT JOIN a p ON p.user_id = a.user_id AND p.m = (a.m - INTERVAL 1 MONTH)::DATE
    GROUP BY a.m
), gone AS (
    SELECT (p.m + INTERVAL 1 MONTH)::DATE AS month_start, count(*) AS churned_users
    FROM a p LEFT JOIN a n ON n.user_id = p.user_id AND n.m = (p.m + INTERVAL 1 MONTH)::DATE
    WHERE n.user_id IS NULL
    GROUP BY 1
)
SELECT month_start,
       coalesce(active_users, 0) AS active_users,
       coalesce(new_users, 0) AS new_users,
       coalesce(retained_users, 0) AS retained_users,
       coalesce(resurrected_users, 0) AS resurrected_users,
       coalesce(churned_users, 0) AS churned_users
FROM cur FULL JOIN gone USING (month_start)
WHERE month_start <= (SELECT max(m) FROM a)
ORDER BY month_start
