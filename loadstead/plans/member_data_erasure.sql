-- The personal values of each target, with and without those of members whom the latest extract lacks.
WITH departed AS (
    SELECT member_recid FROM member_list
    GROUP BY member_recid
    HAVING max(extracted_at) < (SELECT max(extracted_at) FROM member_list)
), staff AS (
    SELECT *, sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS memberlist_sha
    FROM member_list
    QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY memberlist_sha)
), cells AS (
    SELECT 'memberlist' AS target_name, member_recid AS member,
        unnest(['member_identifier', 'first_name', 'last_name', 'mobile', 'last_login']) AS column_name,
        unnest([member_identifier, first_name, last_name, mobile, last_login]) AS value
    FROM staff
    UNION ALL
    SELECT table_name, member_id, unnest(['member_name', 'notes']), unnest([member_name, notes])
    FROM timesheet_entries
    JOIN vertical_routes ON vertical = report_vertical
), listed AS (
    SELECT 'memberlist' AS target_name,
        unnest(['member_identifier', 'first_name', 'last_name', 'mobile', 'last_login']) AS column_name
    UNION ALL
    SELECT table_name, unnest(['member_name', 'notes']) FROM vertical_routes
)
SELECT listed.target_name, listed.column_name,
    count(cells.column_name) AS stored_rows,
    count(value) AS values_before,
    count(value) FILTER (departed.member_recid IS NULL) AS values_after,
    values_after AS values_reloaded
FROM listed
LEFT JOIN cells ON listed.target_name = cells.target_name AND listed.column_name = cells.column_name
LEFT JOIN departed ON member = departed.member_recid
GROUP BY listed.target_name, listed.column_name
