-- What each run of each delta load appends and skips.
WITH texts AS (
    SELECT 'member_list' AS source_table, extracted_at,
        concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at))) AS text
    FROM member_list
    UNION ALL
    SELECT 'project_time' AS source_table, extracted_at,
        concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at))) AS text
    FROM project_time
    UNION ALL
    SELECT 'project_scorecards' AS source_table, extracted_at,
        concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at))) AS text
    FROM project_scorecards
),
judged AS (
    SELECT *, extracted_at = min(extracted_at) OVER (PARTITION BY source_table, text) AS is_new FROM texts
)
SELECT source_table, extracted_at, (extracted_at + INTERVAL 330 MINUTE)::DATE AS run_day,
    count(*) AS source_rows, count(*) FILTER (is_new) AS appended_rows,
    appended_rows - count(DISTINCT text) FILTER (is_new) AS repeated_rows,
    source_rows - appended_rows AS skipped_rows,
    (sum(appended_rows) OVER (PARTITION BY source_table ORDER BY extracted_at))::BIGINT AS target_rows
FROM judged
GROUP BY source_table, extracted_at
