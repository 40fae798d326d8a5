-- The unbroken runs of extracts in which a member has one state.
WITH calendar AS (
    SELECT extracted_at, row_number() OVER in_time AS place, lead(extracted_at) OVER in_time AS next_extract
    FROM (SELECT DISTINCT extracted_at FROM member_list)
    WINDOW in_time AS (ORDER BY extracted_at)
),
states AS (
    SELECT * FROM member_list JOIN calendar USING (extracted_at)
    QUALIFY row_number() OVER (PARTITION BY member_recid, extracted_at
        ORDER BY department DESC, work_role DESC, reports_to DESC, inactive DESC) = 1
),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY member_recid, department, work_role, reports_to, inactive ORDER BY place) AS run
    FROM states
)
SELECT member_recid, (row_number() OVER (PARTITION BY member_recid ORDER BY min(place)))::INTEGER AS version_no,
    department, work_role, reports_to, inactive,
    min(extracted_at) AS valid_from, arg_max_null(next_extract, place) AS valid_to
FROM runs
GROUP BY member_recid, department, work_role, reports_to, inactive, run
