-- Legacy files holding some line more than once.
SELECT source_file, count(DISTINCT line_no) AS lines, count(*) AS stored_rows, max(n) AS loads
FROM (SELECT source_file, line_no, count(*) OVER (PARTITION BY source_file, line_no) AS n FROM imported_events)
GROUP BY source_file HAVING max(n) > 1
