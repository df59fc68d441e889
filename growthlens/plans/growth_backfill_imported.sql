-- Growth backfill over the valid legacy lines.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM imported_events
),
parsed AS (
    SELECT source_file, line_no,
           nullif(regexp_replace(user_ref, '^[ \t]+|[ \t]+$', '', 'g'), '') AS user_id,
           regexp_replace(occurred_at, '^[ \t]+|[ \t]+$', '', 'g') AS t,
           lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS event_name
    FROM lines
),
timed AS (
    SELECT *,
           regexp_full_match(coalesce(t, ''), '(\d{4})-(\d{2})-(\d{2})([T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?Z?') AS shaped,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ](\d{2})', 1), '') AS INTEGER), 0) AS hh,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ]\d{2}:(\d{2})', 1), '') AS INTEGER), 0) AS mi,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ]\d{2}:\d{2}:(\d{2})', 1), '') AS INTEGER), 0) AS ss
    FROM parsed
),
checked AS (
    SELECT source_file, line_no, user_id,
           CASE WHEN shaped AND hh <= 23 AND mi <= 59 AND ss <= 59
                     AND substr(t, 1, 4) <> '0000' AND try_strptime(substr(t, 1, 10), '%Y-%m-%d') IS NOT NULL
                THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS activity_date,
           event_name
    FROM timed
),
validated AS (
    SELECT source_file, line_no, user_id, activity_date, event_name,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN activity_date IS NULL THEN 'bad_time' END AS reason
    FROM checked
),
act AS (
    SELECT DISTINCT user_id, activity_date AS day FROM validated WHERE reason IS NULL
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
SELECT * FROM bf
