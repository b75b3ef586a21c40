WITH children(child_table, child_column, parent_table, value) AS (
    SELECT 'dim_customer', 'customer_id', 'customer_master', customer_id
    FROM dim_customer
    UNION ALL
    SELECT 'loan_application', 'customer_id', 'customer_master', customer_id
    FROM loan_application
    UNION ALL
    SELECT 'loan_balance', 'customer_id', 'customer_master', customer_id
    FROM loan_balance
    UNION ALL
    SELECT 'incoming_payments', 'customer_id', 'customer_master', customer_id
    FROM incoming_payments
    UNION ALL
    SELECT 'loan_risk_scores', 'application_id', 'loan_application', application_id
    FROM loan_risk_scores
    UNION ALL
    SELECT 'adverse_actions', 'application_id', 'loan_application', application_id
    FROM adverse_actions
    UNION ALL
    SELECT 'loan_balance', 'application_id', 'loan_application', application_id
    FROM loan_balance
    UNION ALL
    SELECT 'incoming_payments', 'loan_id', 'loan_balance', loan_id
    FROM incoming_payments
),
parents(parent_table, value, known) AS (
    SELECT 'customer_master', customer_id, true FROM customer_master
    UNION SELECT 'loan_application', application_id, true FROM loan_application
    UNION SELECT 'loan_balance', loan_id, true FROM loan_balance
)
SELECT child_table, child_column, parent_table, count(*) AS child_rows,
       count(*) - count(value) AS null_rows, count(value) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NULL) AS orphan_keys
FROM children LEFT JOIN parents USING (parent_table, value)
GROUP BY ALL
