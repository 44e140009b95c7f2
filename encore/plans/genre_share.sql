-- Share of joined staged events per genre, 1 dp.
WITH g AS (
    SELECT t.main_genre, count(*) AS streams
    FROM listens l JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0
    GROUP BY t.main_genre
)
SELECT main_genre, streams,
       (streams::HUGEINT * 2000 + sum(streams) OVER ()) // (2 * sum(streams) OVER ()) / 10.0::DOUBLE AS share_pct
FROM g
