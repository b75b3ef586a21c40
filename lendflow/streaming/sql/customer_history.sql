WITH moments AS (
    SELECT customer_id, last_updated AS valid_from, first_name || ' ' || last_name AS full_name,
           lower(email) AS email, account_status, credit_score
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, last_updated ORDER BY update_id DESC) = 1
),
starts AS (
    FROM moments
    QUALIFY (full_name, email, account_status, credit_score) IS DISTINCT FROM
        lag((full_name, email, account_status, credit_score))
            OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       full_name, email, account_status, credit_score, (valid_to IS NULL)::INT AS is_current
FROM starts
