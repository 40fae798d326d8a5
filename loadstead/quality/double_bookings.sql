-- Current entries that describe the same work as one with a smaller id.
WITH entries AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(hours, ' *-?[0-9]{1,6}([.][0-9]{1,2})? *') THEN hours::DECIMAL(18, 2) END AS hours)
    FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
)
SELECT time_entry_id,
    min(time_entry_id) OVER (
        PARTITION BY member_id, date, company_identifier, site_id, ticket_id, admin_charge_code, worktype, summary,
            notes, hours
    ) AS original_entry_id,
    member_id, date, hours
FROM entries
WHERE member_id IS NOT NULL AND date IS NOT NULL AND hours IS NOT NULL
QUALIFY time_entry_id <> original_entry_id
