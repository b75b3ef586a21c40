WITH entries(label, record_key, detail, payload) AS (
    SELECT 'customer_rejects', customer_id, validation_errors,
           format('"customer_id":"{}","validation_errors":"{}","flagged_at":"{}"',
                  customer_id, validation_errors, '2024-01-15T12:00:00.000000')
    FROM {{customer_rejects}}
    UNION ALL
    SELECT 'scoring_rejects', application_id, 'MISSING_RATE;',
           format('"application_id":"{}","validation_errors":"MISSING_RATE;","flagged_at":"{}"',
                  application_id, '2024-01-15T12:00:00.000000')
    FROM loan_application SEMI JOIN customer_master USING (customer_id)
    WHERE status = 'PENDING_REVIEW' AND annual_income > 0 AND interest_rate IS NULL
    UNION ALL
    SELECT 'status_updates', application_id, decision,
           format('"application_id":"{}","customer_id":"{}","decision":"{}",'
                  || '"risk_score":{},"scored_at":"{}"', application_id, customer_id, decision,
                  risk_score, strftime(scored_at, '%Y-%m-%dT%H:%M:%S.%f'))
    FROM loan_risk_scores
    WHERE scored_at >= TIMESTAMP '2024-01-14'
)
SELECT * REPLACE ('{' || payload || '}' AS payload), TIMESTAMP '2024-01-15 12:00:00' AS logged_at
FROM entries
