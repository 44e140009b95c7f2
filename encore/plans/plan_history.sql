-- Periods of the same plan over the days on which a listener has events.
WITH days AS (
    SELECT user_id, listen_date, bool_or(is_subscriber) AS premium, count(*) AS streams,
           coalesce(sum(revenue_cents), 0) AS revenue
    FROM listens
    WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL AND is_subscriber IS NOT NULL
    GROUP BY ALL
), runs AS (
    -- within a run of one plan both numberings advance together
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_date)
              - row_number() OVER (PARTITION BY user_id, premium ORDER BY listen_date) AS run
    FROM days
), periods AS (
    SELECT user_id, premium, min(listen_date) AS valid_from, sum(streams) AS streams, sum(revenue) AS revenue
    FROM runs GROUP BY user_id, premium, run
)
SELECT p.user_id, p.valid_from,
       CAST((SELECT min(q.valid_from) FROM periods q WHERE q.user_id = p.user_id AND q.valid_from > p.valid_from)
            - INTERVAL 1 DAY AS DATE) AS valid_to,
       CASE WHEN premium THEN 'Premium' ELSE 'Free' END AS plan,
       CAST(streams AS BIGINT) AS streams, CAST(revenue AS BIGINT) AS revenue_cents
FROM periods p
