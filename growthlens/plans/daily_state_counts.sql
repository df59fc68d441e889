-- Users per day and daily state of the backfill.
WITH act AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
firsts AS (
    SELECT user_id, min(day) AS first_active FROM act GROUP BY user_id HAVING min(day) <= DATE '2026-01-31'
),
cal AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) AS g(d)
),
panel AS (
    SELECT f.user_id, f.first_active, c.date
    FROM firsts f JOIN cal c ON c.date >= f.first_active
),
hist AS (
    SELECT p.user_id, p.first_active, p.date,
           max(a.day) AS last_active,
           max(a.day) FILTER (WHERE a.day < p.date) AS prev_active,
           coalesce(bool_or(a.day = p.date), false) AS active,
           list(a.day ORDER BY a.day) FILTER (WHERE a.day IS NOT NULL) AS dates
    FROM panel p
    LEFT JOIN act a ON a.user_id = p.user_id AND a.day <= p.date AND a.day BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'
    GROUP BY p.user_id, p.first_active, p.date
),
bf AS (
    SELECT user_id, first_active, last_active,
           CASE WHEN date = first_active THEN 'New'
            WHEN active AND (date - prev_active) = 1 THEN 'Retained'
            WHEN active AND (date - prev_active) > 1 THEN 'Resurrected'
            WHEN NOT active AND (date - prev_active) = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
           CASE WHEN date = first_active THEN 'New'
            WHEN active AND (date - prev_active) <= 7 THEN 'Retained'
            WHEN active AND (date - prev_active) > 7 THEN 'Resurrected'
            WHEN NOT active AND (date - prev_active) <= 7 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
           coalesce(dates, CAST([] AS DATE[])) AS dates_active,
           date
    FROM hist
)
SELECT date, daily_active_state AS state, count(*) AS users FROM bf GROUP BY 1, 2
