-- The versions that loading a table named customers adds to the dimension.
SELECT (SELECT coalesce(max(dim_customer_sk), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY s.customer_id) AS dim_customer_sk,
       s.customer_id, s.full_name, s.ssn_masked, s.email, s.account_status, s.credit_score,
       DATE '2024-01-15' AS eff_start_date, NULL::DATE AS eff_end_date, 1 AS is_current
FROM {{staged_customers}} s
LEFT JOIN {{current_customer_versions}} c ON s.customer_id = c.customer_id
WHERE c.customer_id IS NULL OR s.full_name != c.full_name OR s.email != c.email
   OR s.account_status != c.account_status OR s.credit_score != c.credit_score
