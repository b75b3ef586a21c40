-- The rows of a table named customers, in staging form.
SELECT * EXCLUDE (ssn) REPLACE (lower(email) AS email),
       first_name || ' ' || last_name AS full_name,
       CASE WHEN length(ssn) >= 7 THEN '***-**-' || ssn[8:] END AS ssn_masked,
       CASE WHEN coalesce(address_line1, address_line2, city, state_code, zip_code) IS NOT NULL
            THEN concat_ws(', ',
                coalesce(address_line1 || ' ' || address_line2, address_line1, address_line2),
                city,
                coalesce(state_code || ' ' || zip_code, state_code, zip_code)) END AS full_address
FROM customers
