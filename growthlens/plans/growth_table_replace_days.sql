-- As-written backfill of 2025-11-01..2025-11-10 with 2025-11-05..07 replaced by the consistent backfill's rows.
WITH w_act AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
w_firsts AS (
    SELECT user_id, min(day) AS first_active FROM w_act GROUP BY user_id HAVING min(day) <= DATE '2025-11-10'
),
w_cal AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2025-11-10', INTERVAL 1 DAY) AS g(d)
),
w_panel AS (
    SELECT f.user_id, f.first_active, c.date
    FROM w_firsts f JOIN w_cal c ON c.date >= f.first_active
),
w_hist AS (
    SELECT p.user_id, p.first_active, p.date,
           max(a.day) AS last_active,
           max(a.day) FILTER (WHERE a.day < p.date) AS prev_active,
           coalesce(bool_or(a.day = p.date), false) AS active,
           list(a.day ORDER BY a.day) FILTER (WHERE a.day IS NOT NULL) AS dates
    FROM w_panel p
    LEFT JOIN w_act a ON a.user_id = p.user_id AND a.day <= p.date AND a.day BETWEEN DATE '2025-11-01' AND DATE '2025-11-10'
    GROUP BY p.user_id, p.first_active, p.date
),
w_bf AS (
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
    FROM w_hist
),
c_act AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
c_firsts AS (
    SELECT user_id, min(day) AS first_active FROM c_act GROUP BY user_id HAVING min(day) <= DATE '2025-11-10'
),
c_cal AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2025-11-10', INTERVAL 1 DAY) AS g(d)
),
c_panel AS (
    SELECT f.user_id, f.first_active, c.date
    FROM c_firsts f JOIN c_cal c ON c.date >= f.first_active
),
c_hist AS (
    SELECT p.user_id, p.first_active, p.date,
           max(a.day) AS last_active,
           max(a.day) FILTER (WHERE a.day < p.date) AS prev_active,
           coalesce(bool_or(a.day = p.date), false) AS active,
           list(a.day ORDER BY a.day) FILTER (WHERE a.day IS NOT NULL) AS dates
    FROM c_panel p
    LEFT JOIN c_act a ON a.user_id = p.user_id AND a.day <= p.date AND a.day <= DATE '2025-11-10'
    GROUP BY p.user_id, p.first_active, p.date
),
c_bf AS (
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
    FROM c_hist
)
SELECT * FROM w_bf WHERE date NOT IN (DATE '2025-11-05', DATE '2025-11-06', DATE '2025-11-07')
UNION ALL
SELECT * FROM c_bf WHERE date IN (DATE '2025-11-05', DATE '2025-11-06', DATE '2025-11-07')
