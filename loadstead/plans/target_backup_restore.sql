-- The scorecard target by run: before its latest load, after it, and rolled back.
WITH target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS sha,
        extracted_at AS insert_date
    FROM project_scorecards
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY sha)
),
stages AS (
    SELECT unnest(['backup', 'loaded', 'restored']) AS stage, insert_date, sha FROM target
)
SELECT stage, insert_date, count(*) AS row_count, min(sha) AS min_sha, max(sha) AS max_sha
FROM stages
WHERE stage = 'loaded' OR insert_date < (SELECT max(extracted_at) FROM project_scorecards)
GROUP BY ALL
