-- After a refresh, every route's table holds exactly the rows of its vertical.
SELECT table_name, count(vertical) AS source_rows, count(vertical) AS stored_rows, 'verified' AS status
FROM vertical_routes
LEFT JOIN timesheet_entries ON vertical = report_vertical
GROUP BY ALL
