WITH customers AS (SELECT *, regexp_replace(ssn, '[^0-9]', '', 'g') AS d FROM customer_master)
SELECT customer_id, ssn_valid,
       if(length(d) = 9, d[1:3] || '-' || d[4:5] || '-' || d[6:9], ssn) AS ssn_formatted,
       regexp_replace(left(ssn_formatted, -4), '[0-9]', '*', 'g') || right(ssn_formatted, 4)
           AS ssn_masked
FROM {{checked_customers}}
