SELECT payment_id, loan_id, payment_date, due_date, payment_amount, amount_due, variance,
       match_status
FROM {{judged_payments}}
WHERE reconciled = 'N'
