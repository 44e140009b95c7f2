-- Segments of two or three levels against the highest skip rate of their parts.
WITH e AS (
    SELECT l.stream_source AS a, CAST(l.platform_id AS VARCHAR) AS b, CAST(l.listen_hour AS VARCHAR) AS c,
           CAST(l.is_subscriber AS VARCHAR) AS d, t.main_genre AS e, l.is_skipped
    FROM listens l LEFT JOIN tracks t ON l.track_id = t.track_id
    WHERE l.listen_duration_sec >= 0 AND l.is_skipped IS NOT NULL
), g AS (
    -- bit i of `fixed` is set where factor i is part of the group
    SELECT 31 - grouping(a, b, c, d, e) AS fixed, a, b, c, d, e, count(*) AS n, count(*) FILTER (WHERE is_skipped) AS hits
    FROM e GROUP BY CUBE (a, b, c, d, e)
), s AS (
    SELECT s.fixed, s.a, s.b, s.c, s.d, s.e, s.n, s.hits::DOUBLE / s.n AS rate, max(p.hits::DOUBLE / p.n) AS p
    FROM g s JOIN g p
      ON p.fixed & s.fixed = p.fixed AND p.fixed NOT IN (0, s.fixed)
     AND (p.fixed & 16 = 0 OR p.a IS NOT DISTINCT FROM s.a) AND (p.fixed & 8 = 0 OR p.b IS NOT DISTINCT FROM s.b)
     AND (p.fixed & 4 = 0 OR p.c IS NOT DISTINCT FROM s.c) AND (p.fixed & 2 = 0 OR p.d IS NOT DISTINCT FROM s.d)
     AND (p.fixed & 1 = 0 OR p.e IS NOT DISTINCT FROM s.e)
    WHERE s.n >= 100 AND bit_count(s.fixed) IN (2, 3) AND bit_count(p.fixed) < 3
    GROUP BY ALL
), f AS (
    SELECT *, list_filter([
        CASE WHEN fixed & 16 > 0 THEN {'f': 'stream_source', 'l': a} END,
        CASE WHEN fixed & 8 > 0 THEN {'f': 'platform_id', 'l': b} END,
        CASE WHEN fixed & 4 > 0 THEN {'f': 'listen_hour', 'l': c} END,
        CASE WHEN fixed & 2 > 0 THEN {'f': 'is_subscriber', 'l': d} END,
        CASE WHEN fixed & 1 > 0 THEN {'f': 'main_genre', 'l': e} END], lambda x: x IS NOT NULL) AS x
    FROM s
)
SELECT x[1].f AS factor_1, x[1].l AS level_1, x[2].f AS factor_2, x[2].l AS level_2, x[3].f AS factor_3, x[3].l AS level_3,
       n AS streams, rate, p AS parts_rate, CASE WHEN p <> 0 THEN rate / p END AS lift,
       rate - p > 3 * sqrt(p * (1 - p) / n) AS stands_out
FROM f
