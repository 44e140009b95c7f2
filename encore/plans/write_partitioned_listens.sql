-- Stored rows per listen_date partition, NULL dates included.
SELECT listen_date, count(*) AS row_count FROM listens GROUP BY listen_date
