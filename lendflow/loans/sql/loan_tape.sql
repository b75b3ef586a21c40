-- A delimited file cannot tell empty text from a missing value.
SELECT loan_id, nullif(loan_type, '') AS loan_type, application_date, requested_amount, term_months,
       interest_rate, credit_score, outstanding_balance, monthly_payment_due, days_past_due
FROM {{loan_snapshot}} LEFT JOIN loan_application USING (application_id)
