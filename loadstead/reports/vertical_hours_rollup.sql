-- Entries, people and hours by table, month and work type, with subtotals.
WITH entries AS (
    SELECT *,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
routed AS (
    SELECT *, date_trunc('month', date)::DATE AS work_month
    FROM entries JOIN vertical_routes ON vertical = report_vertical
)
SELECT (3 - grouping(table_name) - grouping(work_month) - grouping(worktype))::INTEGER AS group_level,
    table_name, work_month, worktype, count(*) AS entry_count, count(*) - count(booked) AS unreadable_count,
    count(DISTINCT member_id) AS member_count, coalesce(sum(booked), 0)::DECIMAL(18, 2) AS total_hours
FROM routed
GROUP BY ROLLUP (table_name, work_month, worktype)
