-- Each month's revenue change split over new, returned, staying and lost listeners.
WITH a AS (
    SELECT user_id, date_trunc('month', listen_date)::DATE AS m, sum(coalesce(revenue_cents, 0)) AS r
    FROM listens WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL
    GROUP BY ALL
), f AS (SELECT user_id, min(m) AS first FROM a GROUP BY user_id),
now AS (
    SELECT a.m, sum(a.r) AS revenue, sum(a.r) FILTER (WHERE a.m = f.first) AS new,
           sum(a.r) FILTER (WHERE a.m > f.first AND b.m IS NULL) AS returned,
           sum(a.r - b.r) FILTER (WHERE b.m IS NOT NULL) AS retained
    FROM a JOIN f USING (user_id) LEFT JOIN a b ON b.user_id = a.user_id AND b.m = a.m - INTERVAL 1 MONTH
    GROUP BY a.m
), before AS (
    SELECT (a.m + INTERVAL 1 MONTH)::DATE AS m, sum(a.r) AS previous, sum(a.r) FILTER (WHERE n.m IS NULL) AS lost
    FROM a LEFT JOIN a n ON n.user_id = a.user_id AND n.m = a.m + INTERVAL 1 MONTH
    GROUP BY a.m
)
SELECT m AS month_start, revenue::BIGINT AS revenue_cents, coalesce(previous, 0)::BIGINT AS previous_cents,
       coalesce(new, 0)::BIGINT AS new_cents, coalesce(returned, 0)::BIGINT AS returned_cents,
       coalesce(retained, 0)::BIGINT AS retained_change_cents, coalesce(lost, 0)::BIGINT AS lost_cents
FROM now LEFT JOIN before USING (m)
