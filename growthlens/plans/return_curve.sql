-- Share of users still away k days after an active day; waits without a return count until the range ends.
WITH act AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(event_time AS DATE) AS day FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2026-01-31'),
next AS (SELECT day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS back FROM act),
waits AS (SELECT coalesce(back, DATE '2026-01-31') - day AS length, back IS NOT NULL AS ended FROM next),
k AS (SELECT unnest(range(1, (SELECT max(length) FROM waits) + 1)) AS k),
counted AS (
    SELECT k, count(*) AS at_risk, count(*) FILTER (WHERE ended AND length = k) AS returned
    FROM k JOIN waits ON length >= k GROUP BY k
)
SELECT CAST(k AS INTEGER) AS days_away, at_risk, returned,
       (SELECT product(1 - c.returned / c.at_risk) FROM counted c WHERE c.k <= counted.k) AS away_share
FROM counted
