-- Stored rows rewritten into the consistent form.
WITH l AS (
    SELECT *, list_sort(list_distinct(list_filter(coalesce(dates_active, CAST([] AS DATE[])),
                                                  lambda v: v IS NOT NULL AND v <= date))) AS lst
    FROM growth_snapshot
)
SELECT user_id,
       CASE WHEN first_active IS NULL OR first_active > list_min(lst) THEN list_min(lst) ELSE first_active END AS first_active,
       list_max(lst) AS last_active, daily_active_state, weekly_active_state, lst AS dates_active, date
FROM l
