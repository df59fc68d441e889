-- Gaps between consecutive active days in the range.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'),
g AS (SELECT user_id, CAST(day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS gap_days FROM act)
SELECT gap_days, count(*) AS occurrences, count(DISTINCT user_id) AS users FROM g WHERE gap_days IS NOT NULL GROUP BY 1
