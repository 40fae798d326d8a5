-- Each fingerprint's stored rows with all extracts, and with all but the second.
WITH sent AS (
    SELECT sha AS project_time_data_sha, extracted_at, count(*) AS copies,
        dense_rank() OVER (ORDER BY extracted_at) <> 2 AS is_sound
    FROM (SELECT sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS sha, extracted_at FROM project_time)
    GROUP BY sha, extracted_at
)
SELECT project_time_data_sha, min(extracted_at) AS old_insert_date, arg_min(copies, extracted_at) AS rows_before,
    min(extracted_at) FILTER (is_sound) AS new_insert_date,
    coalesce(arg_min(copies, extracted_at) FILTER (is_sound), 0) AS rows_after
FROM sent
GROUP BY project_time_data_sha
