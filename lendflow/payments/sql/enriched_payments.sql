SELECT p.payment_id, p.loan_id, p.payment_amount, c.state_code, c.account_status, b.due_date,
       b.monthly_payment_due, b.days_past_due, a.loan_type
FROM incoming_payments p
LEFT JOIN customer_master c ON p.customer_id = c.customer_id
LEFT JOIN (
    FROM loan_balance
    QUALIFY row_number() OVER (PARTITION BY loan_id
                               ORDER BY due_date DESC, monthly_payment_due DESC,
                               days_past_due DESC, application_id DESC NULLS LAST) = 1
) b ON p.loan_id = b.loan_id
LEFT JOIN loan_application a ON b.application_id = a.application_id
