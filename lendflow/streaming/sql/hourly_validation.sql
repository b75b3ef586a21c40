WITH customers AS (SELECT DISTINCT * FROM customer_updates WHERE account_status = 'ACTIVE')
SELECT date_trunc('hour', last_updated) AS hour_start, count(*) AS checked,
       count(validation_errors) AS rejected,
       count(*) FILTER (NOT ssn_valid) AS invalid_ssn,
       count(*) FILTER (NOT email_valid) AS invalid_email,
       count(*) FILTER (NOT phone_valid) AS invalid_phone,
       count(*) FILTER (NOT zip_valid) AS invalid_zip,
       ((20000 * rejected + checked) // (2 * checked)) / 10000 AS reject_rate
FROM {{checked_customers}}
GROUP BY 1
