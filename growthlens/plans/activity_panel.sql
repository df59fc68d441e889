-- Panel user-days left-joined to every event on them (one row per event).
WITH firsts AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, min(CAST(event_time AS DATE)) AS first_active FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
    HAVING min(CAST(event_time AS DATE)) <= DATE '2026-01-31'
),
cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) AS g(d)),
panel AS (SELECT f.user_id, f.first_active, c.date FROM firsts f JOIN cal c ON c.date >= f.first_active),
ev AS (SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT p.user_id, p.first_active, p.date, e.day AS event_date
FROM panel p LEFT JOIN ev e ON e.user_id = p.user_id AND e.day = p.date
