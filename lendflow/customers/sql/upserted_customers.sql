SELECT * EXCLUDE (update_id)
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC, update_id DESC) = 1
UNION ALL
FROM customer_master ANTI JOIN customer_updates USING (customer_id)
