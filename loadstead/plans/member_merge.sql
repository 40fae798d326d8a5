-- Each member's last listed values, and the runs that inserted and last changed them.
WITH listed AS (
    SELECT member_recid, extracted_at, struct_pack(*COLUMNS(* EXCLUDE (extracted_at))) AS state
    FROM member_list
    QUALIFY row_number() OVER (PARTITION BY member_recid, extracted_at ORDER BY
        member_identifier DESC, first_name DESC, last_name DESC, inactive DESC, location DESC, type DESC,
        role_id DESC, work_role DESC, department DESC, time_approver DESC, exp_approver DESC, utilization DESC,
        report_card DESC, mobile DESC, last_login DESC, reports_to DESC, authentication_type DESC, doj DESC,
        title DESC, country DESC) = 1
),
members AS (
    SELECT member_recid, min(extracted_at) AS inserted_at FROM listed GROUP BY ALL
),
runs AS (
    SELECT members.member_recid, inserted_at, run, state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY members.member_recid ORDER BY run) AS changed
    FROM members
    JOIN (SELECT DISTINCT extracted_at AS run FROM member_list) ON run >= inserted_at
    LEFT JOIN listed ON listed.member_recid = members.member_recid AND listed.extracted_at = run
)
SELECT unnest(arg_max(state, run)), arg_max(state IS NULL, run) AS is_deleted,
    inserted_at, max(run) FILTER (changed) AS updated_at
FROM runs
GROUP BY runs.member_recid, inserted_at
