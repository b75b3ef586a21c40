WITH fresh AS {{loan_risk_scoring}}
FROM fresh
UNION ALL
FROM loan_risk_scores ANTI JOIN fresh USING (application_id)
