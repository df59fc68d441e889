-- Events per user on 2025-11-01, every copy counted.
SELECT CAST(user_id AS VARCHAR) AS user_id, DATE '2025-11-01' AS date, count(*) AS event_count FROM user_events WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2025-11-01' GROUP BY 1
