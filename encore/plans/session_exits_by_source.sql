-- Share of plays that end their session: no later play, or none within 30 minutes.
WITH p AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND started_at IS NOT NULL
), e AS (
    SELECT *, coalesce(lead(started_at) OVER w - started_at > INTERVAL 1800 SECOND, true) AS is_exit
    FROM p WINDOW w AS (PARTITION BY user_id ORDER BY started_at, play_id)
)
SELECT stream_source, is_skipped, count(*) AS plays, count(*) FILTER (WHERE is_exit) AS exits,
       100.0::DOUBLE * count(*) FILTER (WHERE is_exit) / count(*) AS exit_rate_pct
FROM e GROUP BY ALL
