-- The table after the appends equals the stored rows.
SELECT user_id, first_active, last_active, daily_active_state, weekly_active_state, dates_active, date FROM growth_snapshot
