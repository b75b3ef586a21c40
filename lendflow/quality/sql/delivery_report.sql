WITH outcomes AS (
    SELECT 'address_corrections' AS feed, l.*, reason
    FROM address_corrections l LEFT JOIN {{address_rejects}} USING (file_name, line_no)
    UNION ALL
    SELECT 'daily_applications', l.*, reason
    FROM daily_applications l LEFT JOIN {{application_rejects}} USING (file_name, line_no)
)
SELECT feed, file_name, count(*) AS lines,
       count(*) FILTER (line_no = 1 OR regexp_full_match(line_text, '\s*')) AS skipped,
       lines - skipped - count(reason) AS accepted, count(reason) AS rejected,
       ((20000 * rejected + lines - skipped) // (2 * greatest(lines - skipped, 1))) / 10000
           AS reject_rate
FROM outcomes
GROUP BY 1, 2
