-- A cleared table: no rows, the growth-table columns.
SELECT user_id, first_active, last_active, daily_active_state, weekly_active_state, dates_active, date FROM growth_snapshot WHERE false
