WITH customers AS (FROM customer_master WHERE last_updated >= TIMESTAMP '2024-01-15'),
staged AS {{customer_extract}},
counts(job_name, rows_out) AS (
    SELECT 'customer_extract', count(*) FROM staged
    UNION ALL SELECT 'customer_validation', count(*)
              FROM {{customer_validation}} WHERE validation_status = 'PASS'
    UNION ALL SELECT 'customer_dimension_load', count(*) FROM {{new_customer_versions}}
    UNION ALL SELECT 'address_standardization', count(*) FROM {{address_standardization}}
    UNION ALL SELECT 'dedup_customer', count(*)
              FROM staged a JOIN staged b ON a.customer_id < b.customer_id
              WHERE a.ssn_masked = b.ssn_masked OR a.email = b.email
    UNION ALL SELECT 'loan_application_ingest', count(*) FROM {{loan_application_ingest}}
    UNION ALL SELECT 'loan_risk_scoring', count(*) FROM {{loan_risk_scoring}}
    UNION ALL SELECT 'loan_status_update', count(*)
              FROM {{upserted_scores}} SEMI JOIN loan_application USING (application_id)
              WHERE scored_at >= TIMESTAMP '2024-01-14'
    UNION ALL SELECT 'payment_match', count(*) FROM {{payment_match}}
    UNION ALL SELECT 'payment_discrepancy', count(*)
              FROM {{payment_match}} WHERE match_status != 'MATCHED'
    UNION ALL SELECT 'payment_settlement', count(*) FROM {{payment_settlement}}
    UNION ALL SELECT 'cfpb_extract', count(*) FROM {{cfpb_extract}}
    UNION ALL SELECT 'occ_compliance_report', count(*) FROM {{occ_compliance_report}}
    UNION ALL SELECT 'regulatory_archive', count(*) FROM {{regulatory_archive}}
)
SELECT job_name, 'SUCCESS' AS status, rows_out FROM counts
