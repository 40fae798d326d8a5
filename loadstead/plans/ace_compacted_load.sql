-- Each distinct ACE report row, with the runs and rows that it stands for, wherever the table was compacted.
WITH report AS (
    SELECT config_id, dash_config_name AS config_name, site_id, site_name, status, additional_data,
        question, answer, config_type, extracted_at
    FROM configurations
    LEFT JOIN configuration_questions USING (config_id, config_type, extracted_at)
    WHERE config_type = 'ACE'
)
SELECT * EXCLUDE (extracted_at),
    min(extracted_at) AS first_insert_date, max(extracted_at) AS last_insert_date,
    count(DISTINCT extracted_at) AS run_count, count(*) AS stored_rows
FROM report
GROUP BY ALL
