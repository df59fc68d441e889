-- Lifecycle accounting on calendar months, 2025-11 to 2026-01.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, CAST(date_trunc('month', min(day)) AS DATE) AS fp FROM act GROUP BY user_id),
up AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS p FROM act),
cal AS (SELECT CAST(d AS DATE) AS p FROM generate_series(DATE '2025-11-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS g(d)),
flags AS (
    SELECT c.p,
           count(u.user_id) AS active_users,
           count(u.user_id) FILTER (WHERE f.fp = c.p) AS new_users,
           count(u.user_id) FILTER (WHERE f.fp <> c.p AND pu.user_id IS NOT NULL) AS retained_users,
           count(u.user_id) FILTER (WHERE f.fp < c.p AND pu.user_id IS NULL) AS resurrected_users
    FROM cal c
    LEFT JOIN up u ON u.p = c.p
    LEFT JOIN firsts f ON f.user_id = u.user_id
    LEFT JOIN up pu ON pu.user_id = u.user_id AND pu.p = CAST(c.p - INTERVAL 1 MONTH AS DATE)
    GROUP BY c.p
),
churn AS (
    SELECT c.p, count(*) AS churned_users
    FROM cal c JOIN up b ON b.p = CAST(c.p - INTERVAL 1 MONTH AS DATE)
    WHERE NOT EXISTS (SELECT 1 FROM up n WHERE n.user_id = b.user_id AND n.p = c.p)
    GROUP BY c.p
)
SELECT f.p AS month_start, f.active_users, f.new_users, f.retained_users, f.resurrected_users,
       coalesce(ch.churned_users, 0) AS churned_users
FROM flags f LEFT JOIN churn ch ON ch.p = f.p
