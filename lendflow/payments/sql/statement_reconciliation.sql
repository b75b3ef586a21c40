WITH bills AS (
    SELECT loan_id, due_date, max(monthly_payment_due)::VARCHAR::DECIMAL(24, 4) AS amount_due
    FROM loan_balance
    GROUP BY ALL
)
SELECT b.*, count(payment_id) AS payments, coalesce(sum(paid), 0)::DECIMAL(24, 4) AS amount_paid,
       (amount_paid - b.amount_due)::DECIMAL(24, 4) AS difference,
       CASE WHEN payments = 0 THEN 'UNPAID' WHEN difference > 0.01 THEN 'OVERPAYMENT'
            WHEN difference < -0.01 THEN 'UNDERPAYMENT' ELSE 'MATCHED' END AS match_status
FROM bills b LEFT JOIN {{judged_payments}} USING (loan_id, due_date)
GROUP BY b.loan_id, b.due_date, b.amount_due
