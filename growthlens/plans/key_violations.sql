-- Keys of the 2025-10-31 rows occurring more than once when appended again.
WITH b AS (SELECT user_id, date FROM growth_snapshot WHERE date = DATE '2025-10-31'),
both_ AS (SELECT user_id, date, 1 AS in_b FROM b UNION ALL SELECT user_id, date, 0 FROM growth_snapshot)
SELECT user_id, date, count(*) AS n FROM both_ GROUP BY user_id, date
HAVING max(in_b) = 1 AND (count(*) > 1 OR user_id IS NULL OR date IS NULL)
