-- Configurations that the ACE report misses because their type is misspelled or missing.
WITH candidates AS (
    SELECT extracted_at, config_id,
        if(regexp_full_match(config_type, ' *[Aa][Cc][Ee] *'), 'misspelled_type', 'missing_type') AS reason,
        (SELECT count(*) FROM configuration_questions AS q
            WHERE q.config_id = c.config_id AND q.extracted_at = c.extracted_at
                AND regexp_full_match(q.config_type, ' *[Aa][Cc][Ee] *')) AS question_rows
    FROM configurations AS c
    WHERE config_type IS DISTINCT FROM 'ACE' AND regexp_full_match(coalesce(config_type, ''), ' *([Aa][Cc][Ee])? *')
)
SELECT extracted_at, config_id, max(reason) AS reason, question_rows
FROM candidates
ANTI JOIN (FROM configurations WHERE config_type = 'ACE') USING (extracted_at, config_id)
WHERE reason = 'misspelled_type' OR question_rows > 0
GROUP BY ALL
