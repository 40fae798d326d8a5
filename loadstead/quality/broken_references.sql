-- The ids that rows refer to without a parent record.
WITH orphans AS (
    SELECT 'entry_member' AS link_name, member_id AS missing_id
    FROM timesheet_entries ANTI JOIN member_list ON member_id = member_recid
    UNION ALL
    SELECT 'entry_ticket', ticket_id
    FROM timesheet_entries ANTI JOIN project_scorecards USING (ticket_id)
    UNION ALL
    SELECT 'time_project', project_id
    FROM project_time ANTI JOIN project_scorecards USING (project_id, extracted_at)
    UNION ALL
    SELECT 'question_config', config_id
    FROM configuration_questions ANTI JOIN configurations USING (config_id, config_type, extracted_at)
)
SELECT link_name, missing_id, count(*) AS row_count
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
