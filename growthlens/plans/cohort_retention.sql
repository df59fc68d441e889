-- Daily signup cohorts and their activity k days later.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort FROM act GROUP BY user_id),
members AS (SELECT * FROM firsts WHERE cohort BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort),
grid AS (
    SELECT s.cohort, s.cohort_size, CAST(k AS INTEGER) AS k
    FROM sizes s, range(0, CAST((DATE '2026-01-31' - s.cohort) / 1 AS BIGINT) + 1) AS r(k)
),
hits AS (
    SELECT m.cohort, CAST((a.day - m.cohort) / 1 AS INTEGER) AS k, count(DISTINCT m.user_id) AS active_users
    FROM members m JOIN act a ON a.user_id = m.user_id
    WHERE a.day BETWEEN m.cohort AND DATE '2026-01-31'
    GROUP BY 1, 2
)
SELECT g.cohort AS cohort_date, g.k AS day_offset, g.cohort_size, coalesce(h.active_users, 0) AS active_users,
       CAST(coalesce(h.active_users, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN hits h ON h.cohort = g.cohort AND h.k = g.k
