-- Each table's hours per month as known at the month's end and now, and what makes the difference.
WITH versions AS (
    SELECT DISTINCT time_entry_id, landed_at, vertical, date_trunc('month', date)::DATE AS work_month,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *') THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
),
judged AS (
    SELECT *, work_month + INTERVAL 1 MONTH AS closed_at,
        lead(landed_at) OVER (PARTITION BY time_entry_id ORDER BY landed_at) AS replaced_at,
        replaced_at IS NULL AS counts_now,
        landed_at < closed_at AND coalesce(replaced_at >= closed_at, true) AS counted_at_close,
        min(landed_at) OVER (PARTITION BY time_entry_id) >= closed_at AS is_late
    FROM versions
),
months AS (
    SELECT table_name, work_month, coalesce(sum(booked) FILTER (counted_at_close), 0) AS at_close,
        coalesce(sum(booked) FILTER (counts_now AND is_late), 0) AS late,
        coalesce(sum(booked) FILTER (counts_now), 0) AS present
    FROM judged
    JOIN vertical_routes ON vertical = report_vertical
    WHERE work_month IS NOT NULL AND (counts_now OR counted_at_close)
    GROUP BY ALL
)
SELECT table_name, work_month, at_close::DECIMAL(18, 2) AS hours_at_close, late::DECIMAL(18, 2) AS late_hours,
    (present - at_close - late)::DECIMAL(18, 2) AS corrected_hours, present::DECIMAL(18, 2) AS hours_now
FROM months
