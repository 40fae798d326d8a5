-- Each project's booked hours against its newest scorecard.
WITH lines AS (
    SELECT project_id, translate(trim(billabe, ' '), 'ABEIL', 'abeil') = 'billable' AS is_billable,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN hours::DECIMAL(18, 2) END AS booked
    FROM project_time
    WHERE extracted_at = (SELECT max(extracted_at) FROM project_time)
),
spent AS (
    SELECT project_id, sum(booked) AS booked, sum(booked) FILTER (is_billable) AS billable FROM lines GROUP BY ALL
),
planned AS (
    SELECT project_id, id,
        CASE WHEN regexp_full_match(estimated_hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN estimated_hours::DECIMAL(18, 2) END AS estimated,
        CASE WHEN regexp_full_match(actual_hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *')
            THEN actual_hours::DECIMAL(18, 2) END AS reported
    FROM project_scorecards
    WHERE extracted_at = (SELECT max(extracted_at) FROM project_scorecards)
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY id DESC) = 1
)
SELECT project_id, id AS scorecard_id, coalesce(booked, 0)::DECIMAL(18, 2) AS booked_hours,
    coalesce(billable, 0)::DECIMAL(18, 2) AS billable_hours, estimated AS estimated_hours, reported AS reported_hours,
    (booked_hours - reported)::DECIMAL(18, 2) AS hours_gap,
    if(estimated > 0, booked_hours / estimated, NULL) AS burn_ratio
FROM spent
FULL JOIN planned USING (project_id)
WHERE project_id IS NOT NULL
