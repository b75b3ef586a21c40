SELECT payment_id, loan_id, customer_id, payment_amount, amount_due, variance, match_status,
       TIMESTAMP '2024-01-15 12:00:00' AS reconciled_at
FROM {{judged_payments}}
WHERE reconciled = 'N' AND payment_date = DATE '2024-01-15'
