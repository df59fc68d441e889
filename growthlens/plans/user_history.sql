-- Stored rows of the monitoring account, matched on exact text.
SELECT user_id, first_active, last_active, daily_active_state, weekly_active_state, dates_active, date FROM growth_snapshot WHERE user_id = '140218442533930911'
