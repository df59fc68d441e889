-- The 20 users with the most distinct events in the range; ties by numeric id.
WITH c AS (
    SELECT user_id, count(DISTINCT event_id) AS events FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31' GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, CAST(user_id AS VARCHAR) AS user_id, events
FROM c ORDER BY events DESC, user_id LIMIT 20
