-- Each member's newest stored rows against their rows in the latest extract.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS sha,
        extracted_at AS insert_date
    FROM member_list
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY sha)
),
versions AS (
    SELECT member_recid, insert_date, count(*) AS copies,
        list_sort(list(DISTINCT [UNPACK(COLUMNS(* EXCLUDE (sha, insert_date))::VARCHAR)])) AS states
    FROM target
    GROUP BY member_recid, insert_date
),
stored AS (
    SELECT member_recid, sum(copies) AS copies, max(insert_date) AS last_insert_date,
        arg_max(states, insert_date) AS states
    FROM versions
    GROUP BY ALL
),
listed AS (
    SELECT member_recid, list_sort(list(DISTINCT [UNPACK(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR)])) AS states
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list)
    GROUP BY member_recid
)
SELECT member_recid,
    CASE WHEN listed.states IS NULL THEN 'deleted' WHEN stored.states IS NULL THEN 'missing'
        WHEN listed.states IS NOT DISTINCT FROM stored.states THEN 'in_sync' ELSE 'stale' END AS status,
    coalesce(copies, 0)::BIGINT AS stored_rows, last_insert_date
FROM stored
FULL JOIN listed USING (member_recid)
