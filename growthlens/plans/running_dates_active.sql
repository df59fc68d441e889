-- Running list of active days per panel row, oldest first.
WITH firsts AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, min(CAST(event_time AS DATE)) AS first_active FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
    HAVING min(CAST(event_time AS DATE)) <= DATE '2026-01-31'
),
cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) AS g(d)),
panel AS (SELECT f.user_id, f.first_active, c.date FROM firsts f JOIN cal c ON c.date >= f.first_active),
act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
dd AS (
    SELECT p.user_id, p.first_active, p.date, a.day AS event_date
    FROM panel p LEFT JOIN act a ON a.user_id = p.user_id AND a.day = p.date
)
SELECT user_id, date,
       coalesce(list(event_date ORDER BY event_date) FILTER (WHERE event_date IS NOT NULL)
                OVER (PARTITION BY user_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                CAST([] AS DATE[])) AS dates_active
FROM dd
