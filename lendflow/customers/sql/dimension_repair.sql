SELECT * EXCLUDE (next_start)
         REPLACE (next_start AS eff_end_date, (next_start IS NULL)::INT AS is_current),
       eff_end_date IS DISTINCT FROM next_start OR is_current != (next_start IS NULL)::INT
           AS repaired
FROM (
    SELECT *, lead(eff_start_date) OVER (
        PARTITION BY customer_id ORDER BY eff_start_date, dim_customer_sk) AS next_start
    FROM dim_customer
)
