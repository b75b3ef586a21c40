WITH applications AS (
    FROM loan_application SEMI JOIN customer_master USING (customer_id)
    WHERE status = 'PENDING_REVIEW'
)
SELECT application_id, customer_id, score AS risk_score,
       CASE WHEN score >= 80 THEN 'LOW' WHEN score >= 60 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_tier,
       round(dti::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS dti_ratio, ltv_ratio, decision,
       format('credit={};employment={};dti={};model=v3.2',
              credit_points, employment_points, dti_points)
           AS decision_factors,
       TIMESTAMP '2024-01-15 12:00:00' AS scored_at
FROM {{scored_applications}}
WHERE NOT missing_rate
