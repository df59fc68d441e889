-- Events whose first copy arrived at or after the next day's 06:00.
WITH f AS (SELECT event_id, min(received_at) AS arrival,
       arg_min(event_time, (received_at, event_time)) AS event_time,
       arg_min(user_id, (received_at, event_time, user_id)) AS user_id
FROM user_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY event_id)
SELECT event_id, CAST(user_id AS VARCHAR) AS user_id, event_time, arrival, CAST(event_time AS DATE) AS event_date
FROM f WHERE arrival >= CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR
