-- Row count of the raw event table and whether it is positive.
SELECT count(*) AS row_count, count(*) > 0 AS passed FROM listens
