-- Counts and widths per mapped column.
WITH mapped AS (
    SELECT 'member_list' AS source_table, column_name FROM (DESCRIBE member_list)
    UNION ALL
    SELECT 'project_time' AS source_table, column_name FROM (DESCRIBE project_time)
    UNION ALL
    SELECT 'project_scorecards' AS source_table, column_name FROM (DESCRIBE project_scorecards)
    UNION ALL
    SELECT 'timesheet_entries' AS source_table, column_name FROM (DESCRIBE timesheet_entries)
),
cells AS (
    SELECT 'member_list' AS source_table, *
    FROM (SELECT COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM member_list)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'project_time' AS source_table, *
    FROM (SELECT COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM project_time)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'project_scorecards' AS source_table, *
    FROM (SELECT COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM project_scorecards)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'timesheet_entries' AS source_table, *
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM timesheet_entries)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
)
SELECT source_table, column_name, count(cells.column_name) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(*) FILTER (contains(text, '||')) AS delimiter_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM mapped
LEFT JOIN cells USING (source_table, column_name)
WHERE column_name NOT IN ('extracted_at', 'landed_at')
GROUP BY source_table, column_name
