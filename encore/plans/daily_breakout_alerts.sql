-- Streams of the last seven days against a quarter of the 28 days before.
WITH e AS (
    SELECT track_id, listen_date FROM listens
    WHERE listen_duration_sec >= 0 AND track_id IS NOT NULL AND listen_date IS NOT NULL
), d AS (
    SELECT track_id, listen_date, count(*) AS n FROM e GROUP BY ALL
), w AS (
    SELECT a.track_id, a.listen_date AS alert_date,
           CAST(sum(b.n) FILTER (WHERE a.listen_date - b.listen_date <= 6) AS BIGINT) AS recent_streams,
           coalesce(sum(b.n) FILTER (WHERE a.listen_date - b.listen_date >= 7), 0) / 4.0::DOUBLE AS usual_streams
    FROM d a JOIN d b ON a.track_id = b.track_id AND a.listen_date - b.listen_date BETWEEN 0 AND 34
    GROUP BY ALL
)
SELECT track_id, alert_date, recent_streams, usual_streams,
       CASE WHEN usual_streams > 0 THEN recent_streams / usual_streams END AS spike_ratio
FROM w
WHERE recent_streams >= 100 AND recent_streams >= 3 * usual_streams
  AND alert_date >= (SELECT min(listen_date) FROM e) + 34
