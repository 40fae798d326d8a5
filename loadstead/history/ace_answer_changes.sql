-- The ACE questions whose set of answers differs from the previous one.
WITH sets AS (
    SELECT config_id, question, extracted_at, list_sort(list_distinct(list(answer))) AS new_answers
    FROM configuration_questions
    SEMI JOIN configurations USING (config_id, config_type, extracted_at)
    WHERE config_type = 'ACE' AND question IS NOT NULL
    GROUP BY ALL
)
SELECT config_id, question, extracted_at, lag(extracted_at) OVER in_time AS previous_extracted_at,
    lag(new_answers) OVER in_time AS old_answers, new_answers
FROM sets
WINDOW in_time AS (PARTITION BY config_id, question ORDER BY extracted_at)
QUALIFY old_answers <> new_answers
