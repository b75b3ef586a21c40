SELECT a.application_id, a.loan_type,
       if(a.requested_amount < 0, '-$', '$') || format('{:,.2f}', abs(a.requested_amount))
           AS requested_amount,
       strftime(a.application_date, '%m/%d/%Y') AS application_date,
       CASE WHEN a.application_id IN (
           SELECT application_id FROM adverse_actions
           WHERE adverse_action_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
       ) THEN 'DENIED' ELSE coalesce(s.decision, a.status) END AS action_taken,
       c.state_code, CASE WHEN length(c.zip_code) >= 3 THEN c.zip_code[1:3] END AS census_tract,
       CASE WHEN c.annual_income < 50000 THEN 'LOW' WHEN c.annual_income < 100000 THEN 'MEDIUM'
            WHEN c.annual_income >= 100000 THEN 'HIGH' ELSE 'NOT_REPORTED' END AS income_bracket,
       '2024-01-01 to 2024-03-31' AS report_period
FROM loan_application a
LEFT JOIN loan_risk_scores s ON a.application_id = s.application_id
LEFT JOIN customer_master c ON a.customer_id = c.customer_id
WHERE a.application_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
