-- The project time rows of the first extract that has their fingerprint.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS project_time_data_sha,
        extracted_at AS insert_date
    FROM project_time
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY project_time_data_sha)
)
SELECT * FROM target
