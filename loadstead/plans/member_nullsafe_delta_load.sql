-- Each distinct staff row, and whether an earlier one has the same joined text.
WITH keyed AS (
    SELECT *, [UNPACK(COLUMNS(* EXCLUDE (extracted_at))::VARCHAR)] AS texts
    FROM member_list
)
SELECT sha256(array_to_string([if(t IS NULL, 'N', 'V' || length(t) || ':' || t) FOR t IN texts], '')) AS row_sha,
    * EXCLUDE (extracted_at, texts),
    extracted_at AS insert_date,
    extracted_at > min(extracted_at) OVER (PARTITION BY array_to_string(texts, '||')) AS missed_by_plain
FROM keyed
QUALIFY row_number() OVER (PARTITION BY texts ORDER BY extracted_at) = 1
