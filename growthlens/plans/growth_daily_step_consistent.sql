-- Consistent daily step to 2025-11-01 from the stored rows of 2025-10-31.
WITH y AS (
    SELECT * FROM growth_snapshot WHERE date = DATE '2025-10-31'
),
t AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id FROM user_events WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) = DATE '2025-11-01'
)
SELECT coalesce(t.user_id, y.user_id) AS user_id,
       coalesce(y.first_active, CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-01' END) AS first_active,
       CASE WHEN t.user_id IS NOT NULL THEN DATE '2025-11-01' ELSE y.last_active END AS last_active,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND (DATE '2025-11-01' - y.last_active) = 1 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND (DATE '2025-11-01' - y.last_active) > 1 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND (DATE '2025-11-01' - y.last_active) = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN y.user_id IS NULL THEN 'New'
            WHEN t.user_id IS NOT NULL AND (DATE '2025-11-01' - y.last_active) <= 7 THEN 'Retained'
            WHEN t.user_id IS NOT NULL AND (DATE '2025-11-01' - y.last_active) > 7 THEN 'Resurrected'
            WHEN t.user_id IS NULL AND (DATE '2025-11-01' - y.last_active) <= 7 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       list_sort(list_distinct(list_concat(
           list_filter(coalesce(y.dates_active, CAST([] AS DATE[])), lambda v: v IS NOT NULL),
           CASE WHEN t.user_id IS NOT NULL THEN [DATE '2025-11-01'] ELSE CAST([] AS DATE[]) END))) AS dates_active,
       DATE '2025-11-01' AS date
FROM t FULL OUTER JOIN y ON t.user_id = y.user_id
