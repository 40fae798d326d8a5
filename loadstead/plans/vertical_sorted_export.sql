-- The first and last place of each member in their table's sorted rows.
WITH records AS (
    SELECT table_name, member_name,
        row_number() OVER (PARTITION BY table_name ORDER BY member_name NULLS FIRST) AS place
    FROM timesheet_entries
    JOIN vertical_routes ON vertical = report_vertical
)
SELECT table_name, member_name, min(place) AS first_position, max(place) AS last_position
FROM records
GROUP BY ALL
