WITH records AS (
    SELECT 'customer_master' AS table_name, customer_id AS key, annual_income AS amount,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM customer_master
    UNION ALL
    SELECT 'loan_application' AS table_name, application_id AS key, requested_amount AS amount,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM loan_application
    UNION ALL
    SELECT 'loan_balance' AS table_name, loan_id AS key, outstanding_balance AS amount,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM loan_balance
    UNION ALL
    SELECT 'incoming_payments' AS table_name, payment_id AS key, payment_amount AS amount,
           [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM incoming_payments
)
SELECT table_name, count(*) AS row_count, count(DISTINCT key) AS distinct_keys,
       sum(len(cells) - list_count(cells))::BIGINT AS null_values,
       coalesce(sum(amount::VARCHAR::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS amount_total
FROM records
GROUP BY table_name
