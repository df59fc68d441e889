-- Distinct events and users per day and normalised event name.
SELECT CAST(event_time AS DATE) AS date, lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS event_name, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users FROM user_events WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31' GROUP BY 1, 2
