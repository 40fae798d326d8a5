-- Each file version against its path's previous one and the first with its bytes.
SELECT version_id, file_path, octet_length(content) AS size_bytes, sha256(content) AS content_sha,
    CASE WHEN lag(content) OVER of_path IS NULL THEN 'new'
        WHEN lag(content) OVER of_path = content THEN 'unchanged' ELSE 'changed' END AS change_kind,
    nullif(first_value(version_id) OVER of_bytes, version_id) AS same_as_version
FROM site_files
WINDOW of_path AS (PARTITION BY file_path ORDER BY modified_at, version_id),
    of_bytes AS (PARTITION BY content ORDER BY modified_at, version_id)
