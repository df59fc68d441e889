-- Event ids stored more than once.
SELECT event_id, count(*) AS copies, min(received_at) AS first_arrival, max(received_at) AS last_arrival,
       ((count(DISTINCT user_id) + CASE WHEN count(user_id) < count(*) THEN 1 ELSE 0 END) > 1 OR (count(DISTINCT event_time) + CASE WHEN count(event_time) < count(*) THEN 1 ELSE 0 END) > 1 OR (count(DISTINCT event_name) + CASE WHEN count(event_name) < count(*) THEN 1 ELSE 0 END) > 1 OR (count(DISTINCT platform) + CASE WHEN count(platform) < count(*) THEN 1 ELSE 0 END) > 1 OR (count(DISTINCT properties) + CASE WHEN count(properties) < count(*) THEN 1 ELSE 0 END) > 1) AS conflicting
FROM user_events GROUP BY event_id HAVING count(*) > 1
