-- Active members whose approver of time or expenses may be unable to approve.
WITH staff AS (
    SELECT *, regexp_full_match(inactive, ' *[Ff][Aa][Ll][Ss][Ee] *') IS TRUE AS is_active,
        regexp_full_match(inactive, ' *[Tt][Rr][Uu][Ee] *') IS TRUE AS is_inactive
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list)
),
members AS (
    FROM staff
    WHERE is_active
    QUALIFY row_number() OVER (
        PARTITION BY member_recid ORDER BY member_identifier DESC, time_approver DESC, exp_approver DESC) = 1
),
duties AS (
    SELECT member_recid, member_identifier, 'time' AS approval_of, time_approver AS approver FROM members
    UNION ALL
    SELECT member_recid, member_identifier, 'expenses', exp_approver FROM members
),
judged AS (
    SELECT *,
        CASE
            WHEN coalesce(approver, '') = '' THEN 'missing'
            WHEN approver = member_identifier THEN 'self'
            WHEN approver IN (SELECT member_identifier FROM staff WHERE is_active) THEN NULL
            WHEN approver IN (SELECT member_identifier FROM staff WHERE NOT is_inactive) THEN 'unknown_state'
            WHEN approver IN (SELECT member_identifier FROM staff) THEN 'inactive'
            ELSE 'unknown'
        END AS problem
    FROM duties
)
FROM judged
WHERE problem IS NOT NULL
