-- Rows and entries per vertical, with their destination.
SELECT coalesce(vertical, report_vertical) AS vertical, coalesce(table_name, '_unrouted') AS table_name,
    count(time_entry_id) AS row_count, count(DISTINCT time_entry_id) AS entry_count,
    count(time_entry_id) / greatest((SELECT count(*) FROM timesheet_entries), 1) AS row_share
FROM timesheet_entries
FULL JOIN vertical_routes ON vertical = report_vertical
GROUP BY 1, 2
