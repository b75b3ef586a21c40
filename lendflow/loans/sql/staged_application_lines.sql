WITH applications AS MATERIALIZED {{accepted_application_lines}}
SELECT file_name, line_no, application_id, customer_id, loan_type, requested_amount,
       if(requested_amount < 0, '-$', '$') || format('{:,.2f}', abs(requested_amount))
           AS formatted_amount,
       term_months, interest_rate,
       CASE WHEN annual_income <= 0 THEN 0
            ELSE round((monthly_payment * 12 / annual_income)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
       END AS dti_ratio,
       ltv_ratio, application_date
FROM {{priced_applications}}
