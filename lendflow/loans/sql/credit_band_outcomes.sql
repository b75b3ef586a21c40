SELECT CASE WHEN credit_score >= 750 THEN '750_AND_UP' WHEN credit_score >= 700 THEN '700_TO_749'
            WHEN credit_score >= 650 THEN '650_TO_699' ELSE 'UNDER_650' END AS credit_band,
       count(*) AS applications, count(days_past_due) AS with_bills,
       count(*) FILTER (stored_decision = 'AUTO_DECLINE') AS declines,
       count(*) FILTER (days_past_due > 30) AS delinquent_30,
       count(*) FILTER (days_past_due > 60) AS delinquent_60,
       count(*) FILTER (days_past_due > 90) AS delinquent_90,
       ((20000 * declines + applications) // (2 * applications)) / 10000 AS decline_rate,
       if(with_bills = 0, 0, ((20000 * delinquent_30 + with_bills) // (2 * with_bills)) / 10000)
           AS delinquency_rate
FROM {{loan_portfolio}}
GROUP BY 1
