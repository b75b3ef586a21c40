SELECT (date_trunc('month', application_date) + to_months(month))::DATE AS due_month,
       count(*) AS loans, (sum(payment - interest)::BIGINT * 0.01)::DECIMAL(28, 2) AS principal,
       (sum(interest)::BIGINT * 0.01)::DECIMAL(28, 2) AS interest,
       (sum(owed - payment)::BIGINT * 0.01)::DECIMAL(28, 2) AS closing_balance
FROM {{monthly_repayments}} JOIN loan_application USING (application_id)
WHERE due_month > DATE '2024-01-15'
GROUP BY 1
