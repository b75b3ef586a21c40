SELECT loan_type, n AS total_loans, total_volume,
       ((20000 * declined + n) // (2 * n)) / 10000 AS decline_rate,
       ((20000 * over_30 + n) // (2 * n)) / 10000 AS delinquency_rate_30,
       ((20000 * over_60 + n) // (2 * n)) / 10000 AS delinquency_rate_60,
       ((20000 * over_90 + n) // (2 * n)) / 10000 AS delinquency_rate_90,
       'Q1-2024' AS quarter
FROM (
    SELECT loan_type, count(*) AS n,
           sum(requested_amount::VARCHAR::DECIMAL(38, 6))::DOUBLE AS total_volume,
           count(*) FILTER (stored_decision = 'AUTO_DECLINE') AS declined,
           count(*) FILTER (days_past_due > 30) AS over_30,
           count(*) FILTER (days_past_due > 60) AS over_60,
           count(*) FILTER (days_past_due > 90) AS over_90
    FROM {{loan_portfolio}}
    GROUP BY loan_type
)
