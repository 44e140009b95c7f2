-- The CSV export reads back as exactly the raw event rows.
SELECT user_id, track_id, platform_id, listen_date, listen_hour, stream_source, listen_duration_sec,
       is_skipped, is_liked, is_subscriber, revenue_cents
FROM listens
