-- The rows of a table named customers, with the outcome of each contact rule.
SELECT *, replace(ssn, '-', '') AS ssn_digits,
       coalesce(regexp_full_match(ssn_digits, '[0-9]{9}') AND ssn_digits[1:3] NOT IN ('000', '666')
                AND ssn_digits[1:3] < '900' AND ssn_digits[4:5] != '00'
                AND ssn_digits[6:9] != '0000',
                false) AS ssn_valid,
       coalesce(email LIKE '%@%', false) AS email_valid,
       coalesce(length(regexp_replace(phone_primary, '[^0-9]', '', 'g')) = 10, false)
           AS phone_valid,
       coalesce(regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?'), false) AS zip_valid,
       nullif(if(ssn_valid, '', 'INVALID_SSN;') || if(email_valid, '', 'INVALID_EMAIL;')
              || if(phone_valid, '', 'INVALID_PHONE;') || if(zip_valid, '', 'INVALID_ZIP;'),
              '') AS validation_errors
FROM customers
