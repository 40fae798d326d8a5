-- The filled values per column and extract, against the extract before.
WITH cells AS (
    SELECT 'member_list' AS source_table, *
    FROM (SELECT extracted_at, COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM member_list)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (extracted_at)))
    UNION ALL
    SELECT 'project_time' AS source_table, *
    FROM (SELECT extracted_at, COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM project_time)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (extracted_at)))
    UNION ALL
    SELECT 'project_scorecards' AS source_table, *
    FROM (SELECT extracted_at, COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM project_scorecards)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (extracted_at)))
    UNION ALL
    SELECT 'configurations' AS source_table, *
    FROM (SELECT extracted_at, COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM configurations)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (extracted_at)))
    UNION ALL
    SELECT 'configuration_questions' AS source_table, *
    FROM (SELECT extracted_at, COLUMNS(* EXCLUDE (extracted_at))::VARCHAR FROM configuration_questions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (extracted_at)))
),
counts AS (
    SELECT source_table, extracted_at, column_name, count(*) AS row_count,
        count(*) FILTER (trim(text, ' ') <> '') AS filled_rows
    FROM cells
    GROUP BY ALL
    UNION ALL
    SELECT 'configurations', extracted_at, column_name, 0, 0
    FROM (SELECT extracted_at FROM configuration_questions EXCEPT SELECT extracted_at FROM configurations),
        (DESCRIBE configurations)
    WHERE column_name <> 'extracted_at'
    UNION ALL
    SELECT 'configuration_questions', extracted_at, column_name, 0, 0
    FROM (SELECT extracted_at FROM configurations EXCEPT SELECT extracted_at FROM configuration_questions),
        (DESCRIBE configuration_questions)
    WHERE column_name <> 'extracted_at'
)
SELECT *, lag(filled_rows) OVER (PARTITION BY source_table, column_name ORDER BY extracted_at) AS previous_filled_rows,
    coalesce(100 * filled_rows < 80 * previous_filled_rows, false) AS is_suspect
FROM counts
