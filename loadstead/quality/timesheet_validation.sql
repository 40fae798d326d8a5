-- Each current time entry with each rule that it breaks.
WITH entries AS (
    SELECT *,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
checked AS (
    SELECT time_entry_id, [
        if(member_id IS NULL, 'missing_member', NULL),
        if(date IS NULL, 'missing_date', NULL),
        if(date > landed_at::DATE, 'future_date', NULL),
        if(booked IS NULL, 'unreadable_hours', NULL),
        if(booked <= 0 OR booked > 24, 'hours_out_of_range', NULL),
        if(member_id IS NOT NULL AND date IS NOT NULL AND sum(booked) OVER (PARTITION BY member_id, date) > 24,
            'overbooked_day', NULL)
    ] AS rules
    FROM entries
)
SELECT time_entry_id, unnest([name FOR name IN rules IF name IS NOT NULL]) AS rule_name
FROM checked
