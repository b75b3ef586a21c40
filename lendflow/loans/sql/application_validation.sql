SELECT application_id, requested_amount > 0 AND requested_amount <= 500000 AS amount_valid,
       term_months > 0 AS term_valid, coalesce(interest_rate >= 0, false) AS rate_valid,
       annual_income > 0 AS income_valid, credit_score BETWEEN 300 AND 850 AS score_valid,
       application_date <= DATE '2024-01-15' AS date_valid,
       nullif(if(amount_valid, '', 'INVALID_AMOUNT;') || if(term_valid, '', 'INVALID_TERM;')
              || if(rate_valid, '', 'INVALID_RATE;') || if(income_valid, '', 'INVALID_INCOME;')
              || if(score_valid, '', 'INVALID_CREDIT_SCORE;') || if(date_valid, '', 'DATED_AHEAD;'),
              '') AS validation_errors
FROM loan_application
