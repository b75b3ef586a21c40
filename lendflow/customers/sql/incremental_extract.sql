WITH customers AS (SELECT DISTINCT * FROM customer_updates)
SELECT update_id, last_updated::DATE AS batch_date, customer_id, full_name, ssn_masked, email,
       full_address, account_status, credit_score, (batch_date + 1)::TIMESTAMP AS etl_load_ts
FROM {{staged_customers}}
