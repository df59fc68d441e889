-- Trailing 1, 7 and 28-day distinct users per day, and stickiness.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) AS g(d)),
w AS (
    SELECT c.date,
           count(DISTINCT a.user_id) FILTER (WHERE a.day = c.date) AS dau,
           count(DISTINCT a.user_id) FILTER (WHERE a.day >= c.date - 6) AS wau,
           count(DISTINCT a.user_id) AS mau
    FROM cal c LEFT JOIN act a ON a.day BETWEEN c.date - 27 AND c.date
    GROUP BY c.date
)
SELECT date, dau, wau, mau, CASE WHEN mau > 0 THEN CAST(dau AS DOUBLE) / mau END AS stickiness FROM w
