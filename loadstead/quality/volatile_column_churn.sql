-- How often each staff column changes between a member's unambiguous states.
WITH states AS (
    SELECT member_recid, extracted_at, COLUMNS(* EXCLUDE (member_recid, extracted_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM member_list)
    QUALIFY count(*) OVER (PARTITION BY member_recid, extracted_at) = 1
),
cells AS (
    SELECT *, row_number() OVER in_time > 1 AND text IS DISTINCT FROM lag(text) OVER in_time AS changed
    FROM states UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (member_recid, extracted_at)))
    WINDOW in_time AS (PARTITION BY member_recid, column_name ORDER BY extracted_at)
),
compared AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY member_recid, extracted_at) AS changes FROM cells
)
SELECT column_name, count(*) FILTER (changed) AS change_count,
    count(*) FILTER (changed AND changes = 1) AS sole_change_count,
    count(DISTINCT member_recid) FILTER (changed) AS member_count
FROM (SELECT column_name FROM (DESCRIBE member_list))
LEFT JOIN compared USING (column_name)
WHERE column_name NOT IN ('member_recid', 'extracted_at')
GROUP BY ALL
