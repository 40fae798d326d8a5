-- Each member's weekly share of client hours against their target.
WITH entries AS (
    SELECT *,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
weeks AS (
    SELECT member_id, date_trunc('week', date)::DATE AS week_start, sum(booked)::DECIMAL(18, 2) AS total_hours,
        coalesce(sum(booked) FILTER (admin_charge_code IS NULL), 0)::DECIMAL(18, 2) AS client_hours
    FROM entries
    WHERE booked IS NOT NULL AND member_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
targets AS (
    SELECT member_recid AS member_id,
        max(CASE WHEN regexp_full_match(utilization, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN utilization::DECIMAL(18, 2) END) AS target_pct
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list)
    GROUP BY ALL
)
SELECT weeks.*, if(total_hours > 0, 100 * client_hours / total_hours, NULL) AS utilization_pct, target_pct,
    if(total_hours > 0, 100 * client_hours < target_pct * total_hours, NULL) AS below_target
FROM weeks
LEFT JOIN targets USING (member_id)
