WITH lines AS (FROM address_corrections)
SELECT file_name, line_no, if(len(f) = 6, 'MISSING_VALUE', 'MALFORMED') AS reason,
       if(len(f) = 6, 'customer_id', NULL) AS column_name, line_text
FROM {{split_lines}}
WHERE len(f) IS DISTINCT FROM 6 OR f[1] IS NULL
