-- The rows of a table named applications under the current scorecard.
SELECT * EXCLUDE (risk_score),
       annual_income > 0 AND interest_rate IS NULL AS missing_rate,
       if(annual_income > 0,
          (monthly_payment * 12 + coalesce(existing_debt, 0)) / annual_income, 999)
           AS dti,
       CASE WHEN credit_score >= 750 THEN 100 WHEN credit_score >= 700 THEN 75
            WHEN credit_score >= 650 THEN 50 ELSE 25 END AS credit_points,
       CASE WHEN employment_years >= 5 THEN 100 WHEN employment_years >= 2 THEN 75
            ELSE 50 END AS employment_points,
       CASE WHEN dti < 0.36 THEN 100 WHEN dti < 0.43 THEN 75 WHEN dti < 0.5 THEN 50
            ELSE 25 END AS dti_points,
       (2 * credit_points + employment_points + 2 * dti_points) // 5 AS score,
       CASE WHEN score >= 70 THEN 'AUTO_APPROVE' WHEN score >= 50 THEN 'MANUAL_REVIEW'
            ELSE 'AUTO_DECLINE' END AS decision
FROM {{priced_applications}}
