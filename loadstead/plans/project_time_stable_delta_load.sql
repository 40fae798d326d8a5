-- The first extract in which each copy of each project time line exists.
WITH copies AS (
    SELECT * EXCLUDE (refresh_date_time), row_number() OVER (PARTITION BY
        hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name,
        project_id, project_name, phase_name, extracted_at) AS copy_no
    FROM project_time
)
SELECT * EXCLUDE (extracted_at), min(extracted_at) AS insert_date
FROM copies
GROUP BY ALL
