-- The staff target's fingerprints with and without last_login.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS old_sha,
        extracted_at AS insert_date
    FROM member_list
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY old_sha)
),
pairs AS (
    SELECT old_sha, sha256(concat_ws('||', *COLUMNS(* EXCLUDE (last_login, old_sha, insert_date)))) AS new_sha,
        insert_date, count(*) AS stored_rows
    FROM target
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY new_sha ORDER BY insert_date, old_sha) > 1 AS is_redundant
FROM pairs
