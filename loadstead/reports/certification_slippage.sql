-- The first and last certification target of each scorecard.
WITH dates AS (
    SELECT DISTINCT id, extracted_at,
        CASE WHEN regexp_full_match(new_target_cert_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
                AND NOT contains(new_target_cert_date, '0000')
            THEN try_strptime(trim(new_target_cert_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS replanned,
        CASE WHEN regexp_full_match(target_cert, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
                AND NOT contains(target_cert, '0000')
            THEN try_strptime(trim(target_cert), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS planned,
        CASE WHEN regexp_full_match(contract_expiration_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
                AND NOT contains(contract_expiration_date, '0000')
            THEN try_strptime(trim(contract_expiration_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS contract_end
    FROM project_scorecards
),
targets AS (
    SELECT *, coalesce(replanned, planned) AS target,
        target > lag(target) OVER (PARTITION BY id ORDER BY extracted_at) AS postponed
    FROM dates
    WHERE target IS NOT NULL
)
SELECT id, arg_min(target, extracted_at) AS first_target, arg_max(target, extracted_at) AS last_target,
    (last_target - first_target)::INTEGER AS slip_days, count(*) FILTER (postponed) AS postponements,
    last_target > arg_max_null(contract_end, extracted_at) AS after_contract_end
FROM targets
GROUP BY id
