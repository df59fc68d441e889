-- First active day per user over the whole log.
SELECT CAST(user_id AS VARCHAR) AS user_id, min(CAST(event_time AS DATE)) AS first_active FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
