FROM dim_customer
WHERE is_current = 1
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dim_customer_sk DESC) = 1
