-- One profile per active user.
SELECT user_id, count(*) AS streams, count(DISTINCT track_id) AS distinct_tracks,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
       count(*) FILTER (WHERE is_liked) AS likes,
       min(listen_date) AS first_date, max(listen_date) AS last_date,
       count(DISTINCT listen_date) AS active_days,
       coalesce(bool_or(is_subscriber), false) AS is_premium,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM listens
WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL
GROUP BY user_id
