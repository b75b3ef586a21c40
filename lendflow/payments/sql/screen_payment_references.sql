WITH payments AS (
    SELECT DISTINCT payment_id, payment_method, reference_num,
           reverse(regexp_replace(reference_num, '[^0-9]', '', 'g')) AS d
    FROM incoming_payments
)
SELECT payment_id, payment_method,
       coalesce(regexp_full_match(
           upper(regexp_replace(reference_num, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           '[A-Z]{2}[0-9]{10}'), false) AS account_valid,
       coalesce(list_sum([
           if(i % 2 = 1, d[i]::INT, 2 * d[i]::INT - if(d[i] > '4', 9, 0))
           FOR i IN generate_series(1, length(d))
       ]) % 10 = 0, false) AS luhn_valid,
       regexp_replace(left(reference_num, -4), '[0-9]', '*', 'g') || right(reference_num, 4)
           AS reference_masked
FROM payments
