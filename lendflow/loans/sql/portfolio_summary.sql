SELECT 'Q' || (quarter(application_date) % 4 + 1)
           || '-FY' || (year(application_date) + quarter(application_date) // 4) AS fiscal_quarter,
       loan_type, count(*) AS total_loans,
       sum(requested_amount::VARCHAR::DECIMAL(38, 6))::DOUBLE AS total_volume,
       avg(stored_score) AS avg_risk,
       count(*) FILTER (stored_decision = 'AUTO_DECLINE') AS declines,
       count(*) FILTER (days_past_due > 30) AS delinquent_30,
       count(*) FILTER (days_past_due > 60) AS delinquent_60,
       count(*) FILTER (days_past_due > 90) AS delinquent_90
FROM {{loan_portfolio}}
GROUP BY ALL
