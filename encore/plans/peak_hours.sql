-- The three hours 0-23 with most staged events; ties to the earlier hour.
WITH h AS (
    SELECT listen_hour, count(*) AS streams
    FROM listens
    WHERE listen_duration_sec >= 0 AND listen_hour BETWEEN 0 AND 23
    GROUP BY listen_hour
), r AS (
    SELECT row_number() OVER (ORDER BY streams DESC, listen_hour) AS rank, listen_hour, streams FROM h
)
SELECT rank, listen_hour, streams FROM r WHERE rank <= 3 ORDER BY rank
