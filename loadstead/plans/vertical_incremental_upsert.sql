-- What each month's arrivals change in each vertical table.
WITH months AS (
    SELECT DISTINCT date_trunc('month', landed_at)::DATE AS batch_month FROM timesheet_entries
),
states AS (
    SELECT batch_month, time_entry_id,
        arg_max_null(vertical, landed_at) FILTER (landed_at < batch_month) AS was,
        arg_max_null(vertical, landed_at) AS becomes,
        max(landed_at) >= batch_month AS landed_again
    FROM months
    JOIN timesheet_entries ON landed_at < batch_month + INTERVAL 1 MONTH
    GROUP BY batch_month, time_entry_id
),
grid AS (
    SELECT *, unnest((SELECT list(batch_month) FROM months)) AS batch_month FROM vertical_routes
)
SELECT batch_month, table_name,
    count(*) FILTER (becomes = report_vertical AND was IS DISTINCT FROM report_vertical) AS inserted_rows,
    count(*) FILTER (becomes = report_vertical AND was = report_vertical AND landed_again) AS updated_rows,
    count(*) FILTER (was = report_vertical AND becomes IS DISTINCT FROM report_vertical) AS deleted_rows,
    count(*) FILTER (becomes = report_vertical) AS rows_after
FROM grid
JOIN states USING (batch_month)
GROUP BY ALL
