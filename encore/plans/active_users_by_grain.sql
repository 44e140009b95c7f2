-- Distinct users counted from the events for each grain.
WITH e AS (
    SELECT listen_date AS day, CAST(date_trunc('month', listen_date) AS DATE) AS month, platform_id, user_id, revenue_cents
    FROM listens WHERE listen_duration_sec >= 0
), g AS (
    SELECT 'day' AS grain, day AS period_start, NULL::BIGINT AS platform_id, user_id, revenue_cents FROM e
    UNION ALL SELECT 'month', month, NULL, user_id, revenue_cents FROM e
    UNION ALL SELECT 'platform', NULL, platform_id, user_id, revenue_cents FROM e
    UNION ALL SELECT 'month and platform', month, platform_id, user_id, revenue_cents FROM e
), s AS (
    SELECT grain, period_start, platform_id, count(*) AS streams, count(DISTINCT user_id) AS active_users,
           CAST(coalesce(sum(revenue_cents), 0) AS BIGINT) AS revenue_cents
    FROM g GROUP BY grain, period_start, platform_id
)
SELECT *, CASE WHEN active_users > 0 THEN revenue_cents::DOUBLE / active_users * 1000 END AS rpm FROM s
