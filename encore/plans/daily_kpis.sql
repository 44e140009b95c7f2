-- Streams, users, skip and like rates and revenue per event date.
SELECT listen_date, count(*) AS streams, count(DISTINCT user_id) AS active_users,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
       CASE WHEN count(is_liked) > 0 THEN ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked)) // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM listens
WHERE listen_duration_sec >= 0 AND listen_date IS NOT NULL
GROUP BY listen_date
