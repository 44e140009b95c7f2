-- Raw events whose listening time is NULL or negative.
SELECT count(*) FILTER (WHERE listen_duration_sec IS NULL OR listen_duration_sec < 0) AS violations,
       count(*) FILTER (WHERE listen_duration_sec IS NULL) AS null_violations,
       count(*) FILTER (WHERE listen_duration_sec IS NULL OR listen_duration_sec < 0) = 0 AS passed
FROM listens
