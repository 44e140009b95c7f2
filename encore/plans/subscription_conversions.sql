-- Users with a subscriber event on a day after their first free event.
WITH s AS (
    SELECT * FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL
), f AS (
    SELECT user_id, min(listen_date) AS first_free_date FROM s WHERE is_subscriber = false GROUP BY user_id
)
SELECT f.user_id, f.first_free_date, min(s.listen_date) AS conversion_date
FROM f JOIN s ON s.user_id = f.user_id AND s.is_subscriber AND s.listen_date > f.first_free_date
GROUP BY f.user_id, f.first_free_date
