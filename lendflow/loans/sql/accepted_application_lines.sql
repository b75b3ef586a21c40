SELECT file_name, line_no, f[1] AS application_id, f[2] AS customer_id,
       upper(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS loan_type,
       f[4]::DOUBLE AS requested_amount, f[5]::INT AS term_months, f[6]::DOUBLE AS interest_rate,
       f[7] AS collateral_type, f[8]::DOUBLE AS collateral_value, f[9]::DOUBLE AS annual_income,
       f[10]::INT AS credit_score, f[11]::DATE AS application_date, f[12] AS status
FROM {{judged_application_lines}}
WHERE reason IS NULL
