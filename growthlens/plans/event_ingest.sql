-- One clean row per event id: the first-arrived copy, names normalised.
SELECT event_id,
       CAST(first(user_id ORDER BY received_at, user_id, event_time, event_name NULLS FIRST, platform NULLS FIRST) AS VARCHAR) AS user_id,
       first(event_time ORDER BY received_at, user_id, event_time, event_name NULLS FIRST, platform NULLS FIRST) AS event_time,
       CAST(first(event_time ORDER BY received_at, user_id, event_time, event_name NULLS FIRST, platform NULLS FIRST) AS DATE) AS activity_date,
       lower(regexp_replace(first(event_name ORDER BY received_at, user_id, event_time, event_name NULLS FIRST, platform NULLS FIRST), '^\s+|\s+$', '', 'g')) AS event_name,
       first(platform ORDER BY received_at, user_id, event_time, event_name NULLS FIRST, platform NULLS FIRST) AS platform,
       min(received_at) AS received_at
FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY event_id
