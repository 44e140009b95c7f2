-- The measures under each of the eight settings of three slicers.
WITH c AS (SELECT user_id, min(country) AS country FROM listeners GROUP BY user_id),
g AS (SELECT track_id, min(main_genre) AS main_genre FROM tracks GROUP BY track_id),
e AS (
    SELECT CAST(date_trunc('month', listen_date) AS DATE) AS month_start, country, main_genre, l.user_id, revenue_cents
    FROM listens l LEFT JOIN c ON l.user_id = c.user_id LEFT JOIN g ON l.track_id = g.track_id
    WHERE listen_duration_sec >= 0
), s AS (
    SELECT grouping(month_start) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(main_genre) = 0 AS by_genre,
           month_start, country, main_genre, count(*) AS streams, count(DISTINCT user_id) AS active_users,
           CAST(coalesce(sum(revenue_cents), 0) AS BIGINT) AS revenue_cents
    FROM e GROUP BY CUBE (month_start, country, main_genre)
)
SELECT *, CASE WHEN active_users > 0 THEN revenue_cents::DOUBLE / active_users * 1000 END AS rpm FROM s
