-- Rows whose device time is after arrival or more than 30 days before it.
SELECT event_id, user_id, event_time, received_at,
       CASE WHEN event_time > received_at THEN 'ahead' ELSE 'stale' END AS anomaly
FROM user_events
WHERE event_time IS NOT NULL AND (event_time > received_at OR event_time < received_at - INTERVAL 30 DAY)
