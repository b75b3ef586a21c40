WITH customers AS (
    SELECT *, last_updated::DATE AS day
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, last_updated::DATE ORDER BY last_updated DESC, update_id DESC) = 1
),
days AS (
    SELECT s.*, (s.full_name, s.email, s.account_status, s.credit_score) AS tracked,
           lag(tracked, 1, (c.full_name, c.email, c.account_status, c.credit_score))
               OVER (PARTITION BY s.customer_id ORDER BY day) AS previous
    FROM {{staged_customers}} s
    LEFT JOIN {{current_customer_versions}} c ON s.customer_id = c.customer_id
),
added AS (
    SELECT (SELECT coalesce(max(dim_customer_sk), 0) FROM dim_customer)
               + row_number() OVER (ORDER BY day, customer_id) AS dim_customer_sk,
           customer_id, full_name, ssn_masked, email, account_status, credit_score, day,
           lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day
    FROM days
    WHERE tracked IS DISTINCT FROM previous
)
SELECT d.* REPLACE (coalesce(a.day, d.eff_end_date) AS eff_end_date,
                    if(a.day IS NULL, d.is_current, 0) AS is_current)
FROM dim_customer d
LEFT JOIN (SELECT customer_id, min(day) AS day FROM added GROUP BY 1) a
    ON d.customer_id = a.customer_id AND d.is_current = 1
UNION ALL
SELECT *, (next_day IS NULL)::INT FROM added
