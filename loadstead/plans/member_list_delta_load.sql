-- The staff rows of the first extract that has their fingerprint.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS memberlist_sha,
        extracted_at AS insert_date
    FROM member_list
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY memberlist_sha)
)
SELECT * FROM target
