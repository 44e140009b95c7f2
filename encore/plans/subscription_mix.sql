-- Premium (any subscriber event) against free users, with 1 dp shares.
WITH u AS (
    SELECT user_id, bool_or(coalesce(is_subscriber, false)) AS premium
    FROM listens WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL
    GROUP BY user_id
), p AS (
    SELECT CASE WHEN premium THEN 'Premium' ELSE 'Free' END AS plan, count(*) AS users FROM u GROUP BY 1
)
SELECT plan, users,
       (users::HUGEINT * 2000 + sum(users) OVER ()) // (2 * sum(users) OVER ()) / 10.0::DOUBLE AS share_pct
FROM p
