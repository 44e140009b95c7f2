-- Every day of each year that has an event.
WITH years AS (SELECT DISTINCT year(listen_date) AS y FROM listens WHERE listen_date IS NOT NULL),
days AS (
    SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS time_key
    FROM years
)
SELECT time_key, year(time_key) AS year, month(time_key) AS month, dayname(time_key) AS day_of_week,
       isodow(time_key) >= 6 AS is_weekend
FROM days
