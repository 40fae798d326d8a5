-- The fingerprints that different rows of one table share.
WITH keyed AS (
    SELECT 'member_list' AS source_table, extracted_at,
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS fingerprint,
        [UNPACK(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR)] AS texts
    FROM member_list
    UNION ALL
    SELECT 'project_time' AS source_table, extracted_at,
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS fingerprint,
        [UNPACK(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR)] AS texts
    FROM project_time
    UNION ALL
    SELECT 'project_scorecards' AS source_table, extracted_at,
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS fingerprint,
        [UNPACK(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR)] AS texts
    FROM project_scorecards
)
SELECT source_table, fingerprint, count(DISTINCT texts) AS variant_count, count(*) AS row_count,
    min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM keyed
GROUP BY ALL
HAVING variant_count > 1
