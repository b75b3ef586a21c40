WITH customers AS (FROM customer_master WHERE account_status = 'ACTIVE')
SELECT customer_id, ssn_valid, email_valid, phone_valid, zip_valid,
       if(validation_errors IS NULL, 'PASS', 'REJECT') AS validation_status, validation_errors,
       TIMESTAMP '2024-01-15 12:00:00' AS validated_at
FROM {{checked_customers}}
