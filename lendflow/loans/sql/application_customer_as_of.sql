SELECT a.application_id, a.customer_id, a.application_date, d.dim_customer_sk, d.full_name,
       d.account_status, d.credit_score
FROM loan_application a
LEFT JOIN dim_customer d
    ON a.customer_id = d.customer_id AND d.eff_start_date <= a.application_date
    AND coalesce(d.eff_end_date, DATE 'infinity') > a.application_date
QUALIFY row_number() OVER (
    PARTITION BY a.application_id ORDER BY d.eff_start_date DESC, d.dim_customer_sk DESC) = 1
