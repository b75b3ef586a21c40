SELECT payment_id, loan_id, payment_amount, amount_due, match_status,
       CASE WHEN match_status != 'MATCHED' THEN NULL WHEN payment_amount <= 5000 THEN 'AUTO'
            ELSE 'MANUAL_REVIEW' END AS settlement_type
FROM {{payment_match_backfill}}
