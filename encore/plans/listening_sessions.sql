-- Sessions of plays that start at most 30 minutes after the one before.
WITH p AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND started_at IS NOT NULL
), o AS (
    SELECT *, coalesce(started_at - lag(started_at) OVER w > INTERVAL 1800 SECOND, true)::INT AS opens
    FROM p WINDOW w AS (PARTITION BY user_id ORDER BY started_at, play_id)
), n AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY started_at, play_id) AS session FROM o
)
SELECT user_id, min(started_at) AS session_start, max(started_at) AS session_end, count(*) AS plays,
       count(*) FILTER (WHERE is_skipped) AS skips, coalesce(sum(seconds_played), 0)::BIGINT AS seconds_played
FROM n GROUP BY user_id, session
