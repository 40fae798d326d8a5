-- The timesheet versions without a route, and why they have none.
WITH unrouted AS (
    SELECT time_entry_id, landed_at, vertical, coalesce(trim(vertical, ' '), '') = '' AS is_missing,
        (SELECT min(table_name) FROM vertical_routes
            WHERE lower(regexp_replace(report_vertical, '[^A-Za-z0-9]', '', 'g'))
                = lower(regexp_replace(vertical, '[^A-Za-z0-9]', '', 'g'))) AS similar_route
    FROM timesheet_entries
    ANTI JOIN vertical_routes ON vertical = report_vertical
)
SELECT time_entry_id, landed_at, vertical,
    CASE WHEN is_missing THEN 'missing' WHEN similar_route IS NULL THEN 'unknown' ELSE 'misspelled' END AS reason,
    if(is_missing, NULL, similar_route) AS suggested_table, count(*) AS row_count
FROM unrouted
GROUP BY ALL
