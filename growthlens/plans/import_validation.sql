-- Validated legacy lines: trimmed text ids, strict ISO times, one row per file line.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM imported_events
),
parsed AS (
    SELECT source_file, line_no,
           nullif(regexp_replace(user_ref, '^[ \t]+|[ \t]+$', '', 'g'), '') AS user_id,
           regexp_replace(occurred_at, '^[ \t]+|[ \t]+$', '', 'g') AS t,
           lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS event_name
    FROM lines
),
timed AS (
    SELECT *,
           regexp_full_match(coalesce(t, ''), '(\d{4})-(\d{2})-(\d{2})([T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?Z?') AS shaped,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ](\d{2})', 1), '') AS INTEGER), 0) AS hh,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ]\d{2}:(\d{2})', 1), '') AS INTEGER), 0) AS mi,
           coalesce(CAST(nullif(regexp_extract(t, '^.{10}[T ]\d{2}:\d{2}:(\d{2})', 1), '') AS INTEGER), 0) AS ss
    FROM parsed
),
checked AS (
    SELECT source_file, line_no, user_id,
           CASE WHEN shaped AND hh <= 23 AND mi <= 59 AND ss <= 59
                     AND substr(t, 1, 4) <> '0000' AND try_strptime(substr(t, 1, 10), '%Y-%m-%d') IS NOT NULL
                THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS activity_date,
           event_name
    FROM timed
),
validated AS (
    SELECT source_file, line_no, user_id, activity_date, event_name,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN activity_date IS NULL THEN 'bad_time' END AS reason
    FROM checked
)
SELECT * FROM validated
