-- Each member's team and its hours, from the list of everyone who reaches them.
WITH RECURSIVE listed AS (
    SELECT member_identifier, max(reports_to) AS reports_to
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list) AND member_identifier <> ''
    GROUP BY ALL
),
members AS (
    SELECT below.member_identifier, above.member_identifier AS manager_identifier
    FROM listed AS below
    LEFT JOIN listed AS above
        ON below.reports_to = above.member_identifier AND below.reports_to <> below.member_identifier
),
reaches AS (
    SELECT member_identifier AS origin, member_identifier AS reached FROM members
    UNION
    SELECT origin, manager_identifier
    FROM reaches JOIN members ON reached = member_identifier
    WHERE manager_identifier IS NOT NULL
),
entries AS (
    SELECT *,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
own AS (
    SELECT member_identifier AS origin, sum(booked) AS booked FROM entries GROUP BY ALL
)
SELECT reached AS member_identifier,
    coalesce(sum(booked) FILTER (origin = reached), 0)::DECIMAL(18, 2) AS own_hours,
    count(*) AS team_size, coalesce(sum(booked), 0)::DECIMAL(18, 2) AS team_hours
FROM reaches
LEFT JOIN own USING (origin)
GROUP BY ALL
