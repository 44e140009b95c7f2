-- Presence of the ten event columns in the raw event table.
SELECT c.column_name, c.column_name IN (SELECT name FROM pragma_table_info('listens')) AS present
FROM (VALUES ('user_id'), ('track_id'), ('platform_id'), ('listen_date'), ('listen_hour'),
             ('stream_source'), ('listen_duration_sec'), ('is_skipped'), ('is_liked'),
             ('is_subscriber')) AS c(column_name)
