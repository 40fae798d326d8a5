-- Scorecard dates and amounts in real types, with the number that cannot be read.
WITH texts AS (
    SELECT DISTINCT id, extracted_at,
        [trim(t, ' ') FOR t IN [project_start_date, project_end_date, contract_expiration_date]] AS date_texts,
        [trim(t, ' ') FOR t IN [acv, actual_100p, estimated_hours, actual_hours]] AS amount_texts
    FROM project_scorecards
),
typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND NOT contains(t, '0000')
            THEN try_strptime(t, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END FOR t IN date_texts] AS dates,
        [CASE WHEN regexp_full_match(translate(t, '$,%', ''), '-?[0-9]{1,12}([.][0-9]{1,2})?')
            THEN translate(t, '$,%', '')::DECIMAL(18, 2) END FOR t IN amount_texts] AS amounts
    FROM texts
)
SELECT id AS scorecard_id, extracted_at, dates[1] AS start_date, dates[2] AS end_date, dates[3] AS contract_end,
    amounts[1] AS contract_value, amounts[2] AS percent_complete,
    amounts[3] AS estimated_hours, amounts[4] AS actual_hours,
    (len([t FOR t IN date_texts || amount_texts IF t <> '']) - list_count(dates) - list_count(amounts))::INTEGER
        AS failed_fields
FROM typed
