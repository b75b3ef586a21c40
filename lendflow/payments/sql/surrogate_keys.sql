SELECT row_number() OVER (ORDER BY loan_id, payment_date, payment_id) AS payment_sk, *
FROM (SELECT DISTINCT payment_id, loan_id, payment_date FROM incoming_payments)
