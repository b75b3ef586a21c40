WITH applications AS {{loan_portfolio}}
SELECT coalesce(stored_decision, 'NONE') AS old_decision,
       if(missing_rate, 'MISSING_RATE', decision) AS new_decision,
       count(*) AS applications, sum(requested_amount::VARCHAR::DECIMAL(38, 6))::DOUBLE AS volume,
       count(days_past_due) AS with_bills, count(*) FILTER (days_past_due > 30) AS delinquent,
       if(with_bills = 0, 0, ((20000 * delinquent + with_bills) // (2 * with_bills)) / 10000)
           AS delinquency_rate
FROM {{scored_applications}}
GROUP BY 1, 2
