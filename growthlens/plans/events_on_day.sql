-- App log rows whose event time falls on 2025-11-01.
SELECT event_id, user_id, event_time, event_name, platform, received_at, properties FROM user_events WHERE event_time >= TIMESTAMP '2025-11-01 00:00:00' AND event_time < TIMESTAMP '2025-11-02 00:00:00'
