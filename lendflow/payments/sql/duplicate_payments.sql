SELECT payment_id,
       first_value(payment_id) OVER (charge ORDER BY received_at, payment_id)
           AS original_payment_id,
       loan_id, payment_date, payment_amount, count(*) OVER charge AS charges
FROM (SELECT DISTINCT * FROM incoming_payments WHERE reference_num IS NOT NULL)
WINDOW charge AS (PARTITION BY loan_id, payment_date, payment_amount, payment_method, reference_num)
QUALIFY payment_id != original_payment_id
