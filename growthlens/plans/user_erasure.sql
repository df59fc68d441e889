-- Rows removed from each table for the users whose id is a multiple of 20.
WITH erased AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id FROM user_events WHERE user_id % 20 = 0)
SELECT user_id,
       (SELECT count(*) FROM user_events e WHERE CAST(e.user_id AS VARCHAR) = erased.user_id) AS event_rows,
       (SELECT count(*) FROM imported_events i WHERE trim(i.user_ref, ' ' || chr(9)) = erased.user_id) AS import_rows,
       (SELECT count(*) FROM growth_snapshot g WHERE g.user_id = erased.user_id) AS growth_rows
FROM erased
