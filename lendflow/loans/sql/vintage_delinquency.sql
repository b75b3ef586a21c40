SELECT 'Q' || (quarter(application_date) % 4 + 1)
           || '-FY' || (year(application_date) + quarter(application_date) // 4) AS vintage,
       date_diff('month', application_date, due_date)::INT AS months_on_book,
       count(DISTINCT (application_id, loan_id)) AS loans,
       count(DISTINCT (application_id, loan_id)) FILTER (days_past_due > 30) AS delinquent,
       ((20000 * delinquent + loans) // (2 * loans)) / 10000 AS delinquency_rate
FROM loan_balance JOIN loan_application USING (application_id)
WHERE due_date <= DATE '2024-01-15'
GROUP BY 1, 2
