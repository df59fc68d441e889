-- App log rows that name a user.
SELECT event_id, user_id, event_time, event_name, platform, received_at, properties FROM user_events WHERE user_id IS NOT NULL
