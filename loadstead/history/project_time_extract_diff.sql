-- The lines that each extract adds, removes and keeps, per project.
WITH steps AS (
    SELECT lag(extracted_at) OVER (ORDER BY extracted_at) AS earlier, extracted_at AS later
    FROM (SELECT DISTINCT extracted_at FROM project_time)
    QUALIFY earlier IS NOT NULL
),
old_lines AS (
    SELECT * EXCLUDE (refresh_date_time, extracted_at, earlier) FROM project_time JOIN steps ON extracted_at = earlier
),
new_lines AS (
    SELECT * EXCLUDE (refresh_date_time, extracted_at, earlier) FROM project_time JOIN steps ON extracted_at = later
),
fates AS (
    SELECT 'added' AS fate, * FROM (FROM new_lines EXCEPT ALL FROM old_lines)
    UNION ALL
    SELECT 'removed', * FROM (FROM old_lines EXCEPT ALL FROM new_lines)
    UNION ALL
    SELECT 'kept', * FROM (FROM old_lines INTERSECT ALL FROM new_lines)
)
SELECT later AS extracted_at, project_id, count(*) FILTER (fate = 'added') AS added_rows,
    count(*) FILTER (fate = 'removed') AS removed_rows, count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates
GROUP BY ALL
