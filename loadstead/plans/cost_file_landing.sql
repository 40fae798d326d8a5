-- The latest safe file version under each object key.
SELECT 'landing/' || replace(file_path, ' ', '_') AS object_key, version_id, file_path,
    octet_length(content) AS size_bytes, sha256(content) AS content_sha
FROM site_files
WHERE NOT list_has_any(string_split(file_path, '/'), ['', '.', '..'])
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, version_id DESC) = 1
