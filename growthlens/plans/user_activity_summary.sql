-- One profile row per user active in the range.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'),
g AS (SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM act),
gaps AS (SELECT user_id, CAST(max(gap) AS INTEGER) AS longest_gap, count(*) FILTER (WHERE gap > 1) AS returns FROM g GROUP BY 1),
allrows AS (SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day, event_id FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT r.user_id, min(r.day) AS first_active, max(r.day) FILTER (WHERE r.day <= DATE '2026-01-31') AS last_active,
       count(DISTINCT r.day) FILTER (WHERE r.day BETWEEN DATE '2025-11-01' AND DATE '2026-01-31') AS active_days,
       count(DISTINCT r.event_id) FILTER (WHERE r.day BETWEEN DATE '2025-11-01' AND DATE '2026-01-31') AS events,
       any_value(gp.longest_gap) AS longest_gap, any_value(gp.returns) AS returns
FROM allrows r JOIN gaps gp ON gp.user_id = r.user_id
GROUP BY r.user_id
