-- Each site's current configurations and booked hours, fingerprinted and stamped by the first run.
WITH facts AS (
    SELECT site_id, config_id, config_type FROM configurations
    WHERE extracted_at = (SELECT max(extracted_at) FROM configurations)
    UNION ALL BY NAME
    SELECT site_id, time_entry_id,
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *') THEN hours::DECIMAL(18, 2) END AS booked
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
report AS (
    SELECT site_id, count(DISTINCT config_id) AS config_count,
        count(DISTINCT config_id) FILTER (config_type = 'ACE') AS ace_count,
        count(time_entry_id) AS entry_count, coalesce(sum(booked), 0)::DECIMAL(18, 2) AS total_hours
    FROM facts
    WHERE site_id IS NOT NULL
    GROUP BY site_id
)
SELECT *, sha256(concat_ws('||', *COLUMNS(*))) AS report_sha, TIMESTAMP '2024-08-01' AS insert_date FROM report
