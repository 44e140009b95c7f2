-- Distinct non-NULL listeners among staged events.
SELECT count(DISTINCT user_id) AS active_users FROM listens WHERE listen_duration_sec >= 0
