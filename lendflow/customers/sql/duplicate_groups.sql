SELECT customer_id, match_type, shared_value, min(customer_id) OVER sharing AS master_id,
       count(*) OVER sharing AS group_size, confidence::DOUBLE AS confidence
FROM (
  SELECT customer_id, unnest(['SSN', 'EMAIL', 'NAME']) AS match_type,
         unnest([if(length(ssn) >= 7, '***-**-' || ssn[8:], NULL), lower(email),
                 upper(replace(first_name || ' ' || last_name, 'ß', 'SS'))]) AS shared_value,
         unnest([0.99, 0.95, 0.85]) AS confidence
  FROM customer_master
)
WHERE shared_value IS NOT NULL
WINDOW sharing AS (PARTITION BY match_type, shared_value)
QUALIFY group_size > 1
