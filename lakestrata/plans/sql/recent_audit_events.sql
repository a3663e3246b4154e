WITH now AS (SELECT max(received_at) AS as_of FROM audit_log)
SELECT event_id, event_time, action_name, user_name FROM audit_log, now
WHERE event_time >= as_of - INTERVAL 15 MINUTE AND event_time <= as_of AND received_at <= as_of
