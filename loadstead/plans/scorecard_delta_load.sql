-- The scorecard rows of the first extract that has their fingerprint.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS project_scorecard_sha,
        extracted_at AS insert_date
    FROM project_scorecards
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY project_scorecard_sha)
)
SELECT * FROM target
