FROM dim_customer
WHERE customer_id NOT IN (SELECT customer_id FROM customer_master WHERE account_status = 'CLOSED')
