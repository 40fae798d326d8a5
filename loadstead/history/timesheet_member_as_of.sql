-- Each current time entry with its member's position on the day worked.
WITH entries AS (
    SELECT * FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
)
SELECT time_entry_id, member_id, date, extracted_at AS member_extracted_at, department, work_role, reports_to
FROM entries
LEFT JOIN member_list ON member_recid = member_id AND extracted_at::DATE <= date
QUALIFY row_number() OVER (PARTITION BY time_entry_id
    ORDER BY extracted_at DESC, department DESC, work_role DESC, reports_to DESC) = 1
