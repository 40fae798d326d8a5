-- The ACE report rows of the first extract that has their fingerprint.
WITH report AS (
    SELECT config_id, dash_config_name AS config_name, site_id, site_name, status, additional_data,
        question, answer, config_type, extracted_at
    FROM configurations
    LEFT JOIN configuration_questions USING (config_id, config_type, extracted_at)
    WHERE config_type = 'ACE'
),
target AS (
    SELECT * EXCLUDE (extracted_at),
        sha256(concat_ws('||', *COLUMNS(* EXCLUDE (extracted_at)))) AS ace_config_sha,
        extracted_at AS insert_date
    FROM report
    QUALIFY insert_date = min(insert_date) OVER (PARTITION BY ace_config_sha)
)
SELECT * FROM target
