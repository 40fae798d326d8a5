-- The questions and answers of each current ACE configuration.
WITH current_configurations AS (
    SELECT DISTINCT config_id, config_type, extracted_at
    FROM configurations
    WHERE config_type = 'ACE' AND config_id IS NOT NULL
        AND extracted_at = (SELECT max(extracted_at) FROM configurations)
),
settled AS (
    SELECT config_id, question, max(answer) FILTER (trim(answer, ' ') <> '') AS answer
    FROM current_configurations
    LEFT JOIN configuration_questions USING (config_id, config_type, extracted_at)
    GROUP BY ALL
)
SELECT config_id, count(question) AS question_count, count(answer) FILTER (question IS NOT NULL) AS answered_count,
    coalesce(list({'question': question, 'answer': answer} ORDER BY question) FILTER (question IS NOT NULL), [])
        AS answers
FROM settled
GROUP BY ALL
