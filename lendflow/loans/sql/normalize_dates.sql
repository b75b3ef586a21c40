WITH lines AS (FROM daily_applications),
days AS (
    SELECT file_name, line_no, f[11] AS date_text,
           regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare,
           if(regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare NOT LIKE '0000%',
              try_cast(bare AS DATE), NULL) AS day
    FROM {{split_lines}}
    WHERE len(f) = 12
)
SELECT file_name, line_no, date_text,
       CASE WHEN coalesce(bare, '') = '' THEN 'BLANK' WHEN day IS NULL THEN 'INVALID'
            ELSE 'OK' END AS parse_status,
       day AS parsed_date,
       if(parse_status = 'BLANK', '', strftime(day, '%m/%d/%Y')) AS converted_text,
       'Q' || (quarter(day) % 4 + 1) || '-FY' || (year(day) + quarter(day) // 4) AS fiscal_quarter
FROM days
