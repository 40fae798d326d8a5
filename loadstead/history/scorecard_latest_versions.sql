-- The most recently stored version of each scorecard.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS project_scorecard_sha,
        extracted_at AS insert_date
    FROM project_scorecards
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY project_scorecard_sha)
)
SELECT *, min(insert_date) OVER (PARTITION BY id) AS first_insert_date,
    count(DISTINCT insert_date) OVER (PARTITION BY id) AS version_count
FROM target
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_date DESC) = 1
