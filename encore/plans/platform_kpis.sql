-- Streams, users, skip and like rates and revenue per known platform.
SELECT l.platform_id, p.service_name, count(*) AS streams, count(DISTINCT l.user_id) AS active_users,
       CASE WHEN count(is_skipped) > 0 THEN ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped)) // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
       CASE WHEN count(is_liked) > 0 THEN ((count(*) FILTER (WHERE is_liked))::HUGEINT * 20000 + count(is_liked)) // (2 * count(is_liked)) / 100.0::DOUBLE END AS like_rate_pct,
       sum(l.revenue_cents)::BIGINT AS revenue_cents
FROM listens l JOIN platforms p ON l.platform_id = p.platform_id
WHERE l.listen_duration_sec >= 0
GROUP BY l.platform_id, p.service_name
