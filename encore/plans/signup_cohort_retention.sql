-- Share of each 2024 signup cohort active in each later month of 2024.
WITH c AS (
    SELECT user_id, month(min(signup_date)) AS cohort_month
    FROM listeners WHERE signup_date IS NOT NULL
    GROUP BY user_id HAVING year(min(signup_date)) = 2024
), a AS (
    SELECT DISTINCT user_id, month(listen_date) AS m
    FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND year(listen_date) = 2024
), k AS (SELECT range AS months_since FROM range(0, 13))
SELECT c.cohort_month, k.months_since, count(*) AS cohort_size, count(a.user_id) AS retained_users,
       (count(a.user_id)::HUGEINT * 2000 + count(*)) // (2 * count(*)) / 10.0::DOUBLE AS retention_pct
FROM c
JOIN k ON k.months_since <= 12 - c.cohort_month
LEFT JOIN a ON a.user_id = c.user_id AND a.m = c.cohort_month + k.months_since
GROUP BY c.cohort_month, k.months_since
ORDER BY 1, 2
