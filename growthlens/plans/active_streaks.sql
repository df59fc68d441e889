-- Longest and current runs of consecutive active days.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'),
runs AS (
    SELECT user_id, min(day) AS run_start, max(day) AS run_end, count(*) AS len
    FROM (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM act)
    GROUP BY user_id, grp
)
SELECT user_id,
       CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(run_start, (-len, run_start)) AS streak_start,
       CAST(coalesce(max(len) FILTER (WHERE run_end = DATE '2026-01-31'), 0) AS INTEGER) AS current_streak
FROM runs GROUP BY user_id
