SELECT a.* REPLACE (
    coalesce(s.decision, a.status) AS status,
    coalesce(s.risk_score, a.risk_score) AS risk_score,
    if(s.decision IS NULL, a.last_updated, TIMESTAMP '2024-01-15 12:00:00') AS last_updated)
FROM loan_application a
LEFT JOIN loan_risk_scores s
    ON a.application_id = s.application_id AND s.scored_at >= TIMESTAMP '2024-01-14'
