-- The stretches of weeks in the first half of 2024 in which an active member booked nothing.
WITH entries AS (
    SELECT * FROM timesheet_entries
    QUALIFY row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) = 1
),
active AS (
    SELECT member_recid, max(time_approver) AS time_approver
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list)
    GROUP BY ALL
    HAVING bool_or(lower(trim(inactive, ' ')) = 'false')
),
expected AS (
    SELECT *, DATE '2024-01-01' + 7 * unnest(range(26))::INTEGER AS monday FROM active
),
missing AS (
    SELECT *, monday - 7 * (row_number() OVER (PARTITION BY member_recid ORDER BY monday))::INTEGER AS stretch
    FROM expected
    ANTI JOIN entries ON member_id = member_recid AND date_trunc('week', date) = monday
)
SELECT member_recid, min(monday) AS first_week, max(monday) AS last_week, count(*)::INTEGER AS week_count, time_approver
FROM missing
GROUP BY member_recid, time_approver, stretch
