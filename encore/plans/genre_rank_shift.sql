-- Rank of each genre by streams and by rounded uncapped completion; NULL
-- completion shares the last rank.
WITH g AS (
    SELECT t.main_genre, count(*) AS streams,
           round(round(avg(CASE WHEN t.total_duration_sec <> 0
                          THEN l.listen_duration_sec::DOUBLE / t.total_duration_sec END) * 100, 9), 1) AS c
    FROM listens l JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
    GROUP BY t.main_genre
)
SELECT main_genre,
       rank() OVER (ORDER BY streams DESC) AS volume_rank,
       rank() OVER (ORDER BY c DESC NULLS LAST) AS completion_rank,
       rank() OVER (ORDER BY streams DESC) - rank() OVER (ORDER BY c DESC NULLS LAST) AS rank_shift
FROM g
