SELECT loan_id, count(*) AS payments,
       sum(payment_amount::VARCHAR::DECIMAL(38, 6))::DOUBLE AS amount_received,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM incoming_payments WHERE received_at >= TIMESTAMP '2023-12-15')
GROUP BY loan_id
