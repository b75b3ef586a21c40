WITH applications AS (FROM loan_application)
SELECT application_id,
       round(requested_amount::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS amount_rounded,
       (round(requested_amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT AS amount_cents,
       if(requested_amount < 0, '-$', '$') || format('{:,.2f}', abs(requested_amount))
           AS amount_text,
       requested_amount > 0 AND requested_amount <= 500000 AS amount_valid,
       monthly_payment
FROM {{priced_applications}}
