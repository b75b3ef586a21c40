SELECT a.*, s.risk_score AS stored_score, s.decision AS stored_decision, b.days_past_due
FROM loan_application a
LEFT JOIN loan_risk_scores s USING (application_id)
LEFT JOIN (
    FROM loan_balance
    WHERE due_date <= DATE '2024-01-15'
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY due_date DESC, days_past_due DESC) = 1
) b USING (application_id)
