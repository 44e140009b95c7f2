-- Raw events whose hour is NULL or outside 0..23.
SELECT count(*) FILTER (WHERE listen_hour IS NULL OR listen_hour NOT BETWEEN 0 AND 23) AS violations,
       count(*) FILTER (WHERE listen_hour IS NULL) AS null_violations,
       count(*) FILTER (WHERE listen_hour IS NULL OR listen_hour NOT BETWEEN 0 AND 23) = 0 AS passed
FROM listens
