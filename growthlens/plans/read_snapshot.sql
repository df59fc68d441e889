-- Stored rows of 2025-10-31.
SELECT user_id, first_active, last_active, daily_active_state, weekly_active_state, dates_active, date FROM growth_snapshot WHERE date = DATE '2025-10-31'
