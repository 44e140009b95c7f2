-- Event count, overall skip rate and algorithmic skip rate over raw events.
SELECT
    count(*) AS streams,
    CASE WHEN count(is_skipped) > 0 THEN
        ((count(*) FILTER (WHERE is_skipped))::HUGEINT * 2000 + count(is_skipped))
            // (2 * count(is_skipped)) / 10.0::DOUBLE END AS skip_rate_pct,
    CASE WHEN count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic') > 0 THEN
        ((count(*) FILTER (WHERE is_skipped AND stream_source = 'Algorithmic'))::HUGEINT * 2000
            + count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic'))
            // (2 * count(is_skipped) FILTER (WHERE stream_source = 'Algorithmic')) / 10.0::DOUBLE
        END AS algorithmic_skip_rate_pct
FROM listens
