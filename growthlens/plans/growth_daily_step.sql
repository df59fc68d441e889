-- As-written daily step to 2025-11-01 from the stored rows of 2025-10-31.
WITH y AS (
    SELECT * FROM growth_snapshot WHERE date = DATE '2025-10-31'
),
t AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id FROM user_events WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2025-11-01'
)
SELECT coalesce(t.user_id, y.user_id) AS user_id,
       coalesce(y.first_active, CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-01' END) AS first_active,
       CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-01' ELSE y.date END AS last_active,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND y.last_active = DATE '2025-11-01' - 1 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND y.last_active < DATE '2025-11-01' - 1 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND y.last_active = y.date THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND y.last_active >= DATE '2025-11-01' - 6 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND y.last_active < DATE '2025-11-01' - 6 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND y.last_active < (y.date + 1) - 7 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       CASE WHEN y.dates_active IS NULL
                 THEN CASE WHEN t.user_id IS NOT NULL THEN [DATE '2025-11-01'] ELSE CAST([NULL] AS DATE[]) END
            WHEN t.user_id IS NULL THEN y.dates_active
            ELSE list_prepend(DATE '2025-11-01', y.dates_active) END AS dates_active,
       DATE '2025-11-01' AS date
FROM t FULL OUTER JOIN y ON t.user_id = y.user_id
