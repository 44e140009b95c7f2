-- Source values, NULL included, outside the four accepted ones.
SELECT stream_source, count(*) AS rows
FROM listens
WHERE stream_source IS NULL OR stream_source NOT IN ('Algorithmic', 'Editorial', 'Radio', 'Search')
GROUP BY stream_source
