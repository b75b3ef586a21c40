SELECT application_id, customer_id, last_name, requested_amount, application_date, status
FROM loan_application JOIN customer_master USING (customer_id)
WHERE application_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND requested_amount >= 10000 AND last_name[1:2] = 'O'''
