WITH lines AS (FROM address_corrections),
corrected AS (
    SELECT DISTINCT split_part(file_name, '/', 1) AS delivery, f[1] AS customer_id
    FROM {{split_lines}}
    WHERE len(f) = 6 AND f[1] IS NOT NULL
),
events(file_name, is_address, kind) AS (
    SELECT DISTINCT file_name, false, 'file' FROM daily_applications
    UNION ALL SELECT DISTINCT file_name, true, 'file' FROM address_corrections
    UNION ALL SELECT file_name, false, if(reason IS NULL, 'inserted', 'rejected')
              FROM {{judged_application_lines}}
    UNION ALL SELECT file_name, true, 'rejected' FROM {{address_rejects}}
    UNION ALL SELECT delivery, true,
                     if(delivery = min(delivery) OVER (PARTITION BY customer_id), 'inserted', 'updated')
              FROM corrected
)
SELECT split_part(file_name, '/', 1) AS delivery,
       if(of_addresses, 'stg_address_standardized', 'stg_loan_application') AS target_table,
       count(*) FILTER (is_address = of_addresses AND kind = 'file') AS files,
       count(*) FILTER (is_address = of_addresses AND kind = 'rejected') AS lines_rejected,
       count(*) FILTER (is_address = of_addresses AND kind = 'inserted') AS rows_inserted,
       count(*) FILTER (is_address = of_addresses AND kind = 'updated') AS rows_updated,
       sum(rows_inserted) OVER (PARTITION BY target_table ORDER BY delivery)::BIGINT AS table_rows
FROM (SELECT *, unnest([false, true]) AS of_addresses FROM events)
GROUP BY delivery, target_table
