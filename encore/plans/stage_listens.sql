-- Events with a known, non-negative listening time; the ten event columns.
SELECT user_id, track_id, platform_id, listen_date, listen_hour, stream_source, listen_duration_sec,
       is_skipped, is_liked, is_subscriber
FROM listens
WHERE listen_duration_sec >= 0
