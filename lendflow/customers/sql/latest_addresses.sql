WITH lines AS (FROM address_corrections),
winners AS (
    SELECT *, [upper(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FOR x IN f] AS clean
    FROM {{split_lines}}
    WHERE len(f) = 6 AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT f[1] AS customer_id,
       if(clean[2] = '', '', array_to_string([
           CASE piece WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'BOULEVARD' THEN 'BLVD'
                      WHEN 'DRIVE' THEN 'DR' WHEN 'APARTMENT' THEN 'APT' WHEN 'SUITE' THEN 'STE'
                      ELSE piece END
           FOR piece IN regexp_extract_all(clean[2], '[\pL\p{Nd}_]+|[^\pL\p{Nd}_]+')
       ], '')) AS address_line1,
       clean[3] AS address_line2, clean[4] AS city, clean[5] AS state_code, f[6][1:5] AS zip5,
       CASE WHEN f[6] LIKE '%-%' AND length(f[6]) >= 10 THEN f[6][7:] END AS zip4,
       file_name, line_no
FROM winners
