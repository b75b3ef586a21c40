SELECT DATE '2024-01-15' AS snapshot_date, *,
       CASE WHEN days_past_due > 90 THEN 'OVER_90' WHEN days_past_due > 60 THEN 'OVER_60'
            WHEN days_past_due > 30 THEN 'OVER_30' ELSE 'UP_TO_30' END AS delinquency_band
FROM loan_balance
WHERE due_date <= DATE '2024-01-15'
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY due_date DESC, days_past_due DESC, outstanding_balance DESC, monthly_payment_due DESC,
             customer_id DESC, application_id DESC NULLS LAST) = 1
