-- The ten most-streamed tracks of each 2024 month, ties by track_id.
WITH c AS (
    SELECT month(listen_date) AS month, track_id, count(*) AS streams
    FROM listens
    WHERE listen_duration_sec >= 0 AND track_id IS NOT NULL AND year(listen_date) = 2024
    GROUP BY 1, 2
), r AS (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY streams DESC, track_id) AS rank,
           track_id, streams
    FROM c
)
SELECT month, rank, track_id, streams FROM r WHERE rank <= 10
