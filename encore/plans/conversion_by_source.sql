-- Free listeners per source used while free (before their conversion day,
-- or ever when they never convert), how many converted, and the share.
WITH s AS (
    SELECT * FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL
), f AS (
    SELECT user_id, min(listen_date) AS first_free_date FROM s WHERE is_subscriber = false GROUP BY user_id
), c AS (
    SELECT f.user_id, min(s.listen_date) AS conversion_date
    FROM f JOIN s ON s.user_id = f.user_id AND s.is_subscriber AND s.listen_date > f.first_free_date
    GROUP BY f.user_id
), fs AS (
    SELECT user_id, stream_source, min(listen_date) AS first_on_source
    FROM s WHERE is_subscriber = false GROUP BY user_id, stream_source
), a AS (
    SELECT fs.stream_source, c.conversion_date
    FROM fs LEFT JOIN c ON c.user_id = fs.user_id
    WHERE c.conversion_date IS NULL OR fs.first_on_source < c.conversion_date
)
SELECT stream_source, count(*) AS free_users, count(conversion_date) AS converted_users,
       (count(conversion_date)::HUGEINT * 2000 + count(*)) // (2 * count(*)) / 10.0::DOUBLE AS conversion_pct
FROM a
GROUP BY stream_source
