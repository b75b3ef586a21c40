-- Each stage sees the tables as the stage before left them, under their usual names.
WITH arrived AS MATERIALIZED (
    SELECT * EXCLUDE (file_name, line_no)
    FROM {{accepted_application_lines}} ANTI JOIN loan_application USING (application_id)
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (FROM loan_application UNION ALL BY NAME FROM arrived),
scores AS (WITH loan_application AS (FROM merged) FROM {{upserted_scores}}),
decided AS (
    WITH loan_application AS (FROM merged), loan_risk_scores AS (FROM scores)
    FROM {{loan_status_update}}
)
SELECT application_id, application_id IN (SELECT application_id FROM arrived) AS is_new, loan_type,
       status, decided.risk_score, last_updated, decision_factors
FROM decided LEFT JOIN scores USING (application_id)
