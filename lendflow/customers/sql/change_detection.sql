WITH customers AS (FROM customer_master)
SELECT coalesce(s.customer_id, c.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'NEW' WHEN s.customer_id IS NULL THEN 'GONE'
            ELSE 'CHANGED' END AS change_type,
       CASE WHEN change_type = 'CHANGED' THEN concat_ws(',',
           if(s.full_name IS DISTINCT FROM c.full_name, 'full_name', NULL),
           if(s.email IS DISTINCT FROM c.email, 'email', NULL),
           if(s.account_status IS DISTINCT FROM c.account_status, 'account_status', NULL),
           if(s.credit_score IS DISTINCT FROM c.credit_score, 'credit_score', NULL))
       END AS changed_columns,
       c.dim_customer_sk
FROM {{staged_customers}} s
FULL JOIN {{current_customer_versions}} c ON s.customer_id = c.customer_id
WHERE changed_columns IS DISTINCT FROM ''
