WITH customers AS (FROM customer_master), added AS {{new_customer_versions}}
SELECT d.* REPLACE (coalesce(a.eff_start_date, d.eff_end_date) AS eff_end_date,
                    if(a.customer_id IS NULL, d.is_current, 0) AS is_current)
FROM dim_customer d LEFT JOIN added a ON d.customer_id = a.customer_id AND d.is_current = 1
UNION ALL
FROM added
