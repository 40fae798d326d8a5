-- Each scorecard field that differs from the scorecard's previous extract.
WITH states AS (
    SELECT DISTINCT id, extracted_at, COLUMNS(* EXCLUDE (id, extracted_at))::VARCHAR FROM project_scorecards
)
SELECT id, extracted_at, column_name, lag(extracted_at) OVER in_time AS previous_extracted_at,
    lag(new_value) OVER in_time AS old_value, new_value
FROM states UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (* EXCLUDE (id, extracted_at)))
WINDOW in_time AS (PARTITION BY id, column_name ORDER BY extracted_at)
QUALIFY previous_extracted_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
