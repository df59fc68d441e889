-- Per event day: distinct events, late arrivals and the largest delay.
WITH f AS (SELECT event_id, min(received_at) AS arrival,
       arg_min(event_time, (received_at, event_time)) AS event_time,
       arg_min(user_id, (received_at, event_time, user_id)) AS user_id
FROM user_events WHERE event_time IS NOT NULL GROUP BY event_id)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE CAST(arrival AS DATE) > CAST(event_time AS DATE)) AS late_events,
       CAST(count(*) FILTER (WHERE CAST(arrival AS DATE) > CAST(event_time AS DATE)) AS DOUBLE) / count(*) AS late_share,
       CAST(max(floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM f WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31' GROUP BY 1
