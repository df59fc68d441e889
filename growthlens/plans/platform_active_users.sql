-- Distinct users per day and stored platform value.
SELECT CAST(event_time AS DATE) AS date, platform, count(DISTINCT user_id) AS users FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31' GROUP BY 1, 2
