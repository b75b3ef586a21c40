SELECT file_name, line_no, reason, column_name, line_text
FROM {{judged_application_lines}}
WHERE reason IS NOT NULL
