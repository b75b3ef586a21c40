SELECT payment_id, loan_id, payment_amount AS settlement_amount,
       if(payment_amount <= 5000, 'AUTO', 'MANUAL_REVIEW') AS settlement_type,
       reconciled_at AS settled_at
FROM {{payment_match}}
WHERE match_status = 'MATCHED'
