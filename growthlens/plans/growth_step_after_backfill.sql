-- As-written daily step to 2025-11-10 seeded by the backfill of 2025-11-01 to 2025-11-09.
WITH act AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
firsts AS (
    SELECT user_id, min(day) AS first_active FROM act GROUP BY user_id HAVING min(day) <= DATE '2025-11-09'
),
cal AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2025-11-09', INTERVAL 1 DAY) AS g(d)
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
    LEFT JOIN act a ON a.user_id = p.user_id AND a.day <= p.date AND a.day BETWEEN DATE '2025-11-01' AND DATE '2025-11-09'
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
),
y AS (
    SELECT * FROM bf WHERE date = DATE '2025-11-09'
),
t AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id FROM user_events WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2025-11-10'
)
SELECT coalesce(t.user_id, y.user_id) AS user_id,
       coalesce(y.first_active, CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-10' END) AS first_active,
       CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-10' ELSE y.date END AS last_active,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND y.last_active = DATE '2025-11-10' - 1 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND y.last_active < DATE '2025-11-10' - 1 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND y.last_active = y.date THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND y.last_active >= DATE '2025-11-10' - 6 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND y.last_active < DATE '2025-11-10' - 6 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND y.last_active < (y.date + 1) - 7 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       CASE WHEN y.dates_active IS NULL
                 THEN CASE WHEN t.user_id IS NOT NULL THEN [DATE '2025-11-10'] ELSE CAST([NULL] AS DATE[]) END
            WHEN t.user_id IS NULL THEN y.dates_active
            ELSE list_prepend(DATE '2025-11-10', y.dates_active) END AS dates_active,
       DATE '2025-11-10' AS date
FROM t FULL OUTER JOIN y ON t.user_id = y.user_id
