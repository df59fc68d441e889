-- Stored rows and the conventions they break.
SELECT user_id, date, 'unknown_daily_state' AS rule FROM growth_snapshot
 WHERE daily_active_state IS NULL OR daily_active_state NOT IN ('New', 'Retained', 'Resurrected', 'Churned', 'Stale')
UNION ALL SELECT user_id, date, 'unknown_weekly_state' FROM growth_snapshot
 WHERE weekly_active_state IS NULL OR weekly_active_state NOT IN ('New', 'Retained', 'Resurrected', 'Churned', 'Stale')
UNION ALL SELECT user_id, date, 'null_history' FROM growth_snapshot WHERE dates_active IS NULL
UNION ALL SELECT user_id, date, 'null_in_history' FROM growth_snapshot
 WHERE len(dates_active) > len(list_filter(dates_active, lambda v: v IS NOT NULL))
UNION ALL SELECT user_id, date, 'future_in_history' FROM growth_snapshot
 WHERE len(list_filter(dates_active, lambda v: v > date)) > 0
UNION ALL SELECT user_id, date, 'null_first_active' FROM growth_snapshot WHERE first_active IS NULL
UNION ALL SELECT user_id, date, 'first_after_date' FROM growth_snapshot WHERE first_active > date
