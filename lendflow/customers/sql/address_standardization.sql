SELECT * EXCLUDE (file_name, line_no), TIMESTAMP '2024-01-15 12:00:00' AS standardized_at
FROM {{latest_addresses}}
