-- Every payment once, judged against its loan's last bill due by the day it was paid.
WITH bills AS (
    SELECT loan_id, due_date, max(monthly_payment_due)::VARCHAR::DECIMAL(24, 4) AS due
    FROM loan_balance
    GROUP BY ALL
),
payments AS (
    SELECT DISTINCT *, payment_amount::VARCHAR::DECIMAL(24, 4) AS paid FROM incoming_payments
)
SELECT payment_id, p.loan_id, customer_id, payment_date, reconciled, due_date, paid,
       round(paid, 2)::DOUBLE AS payment_amount, round(due, 2)::DOUBLE AS amount_due,
       round(abs(paid - due), 2)::DOUBLE AS variance,
       CASE WHEN due IS NULL THEN 'UNMATCHED' WHEN paid > due + 0.01 THEN 'OVERPAYMENT'
            WHEN paid < due - 0.01 THEN 'UNDERPAYMENT' ELSE 'MATCHED' END AS match_status
FROM payments p ASOF LEFT JOIN bills b ON p.loan_id = b.loan_id AND p.payment_date >= b.due_date
