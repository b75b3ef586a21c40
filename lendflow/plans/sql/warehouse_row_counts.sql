WITH customers AS (FROM customer_master WHERE last_updated >= TIMESTAMP '2024-01-15'),
scores AS {{upserted_scores}},
settled AS {{payment_settlement}},
stamps(table_name, stamp) AS (
    SELECT 'stg_customer', etl_load_ts FROM {{customer_extract}}
    UNION ALL SELECT 'dim_customer', eff_start_date + INTERVAL 12 HOUR FROM dim_customer
    UNION ALL SELECT 'dim_customer', TIMESTAMP '2024-01-15 12:00' FROM {{new_customer_versions}}
    UNION ALL SELECT 'loan_risk_scores', scored_at FROM scores
    UNION ALL SELECT 'loan_application',
                     if(scored_at >= DATE '2024-01-14', TIMESTAMP '2024-01-15 12:00', last_updated)
              FROM loan_application LEFT JOIN scores USING (application_id)
    UNION ALL SELECT 'payment_reconciliation', reconciled_at FROM {{payment_match}}
    UNION ALL SELECT 'payment_settlement', settled_at FROM settled
    UNION ALL SELECT 'incoming_payments', coalesce(settled_at, reconciled_date)
              FROM (SELECT DISTINCT * FROM incoming_payments) LEFT JOIN settled USING (payment_id)
)
SELECT table_name, count(*) AS row_count,
       count(*) FILTER (stamp = TIMESTAMP '2024-01-15 12:00') AS rows_stamped
FROM stamps
GROUP BY table_name
