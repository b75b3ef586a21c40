WITH cases AS (
    SELECT application_id, status, count(notice_sent) AS actions,
           min(adverse_action_date) AS first_action_date,
           count(*) FILTER (notice_sent = 'Y') AS notices,
           count(*) FILTER (adverse_action_date < application_date) AS early
    FROM loan_application LEFT JOIN (SELECT DISTINCT * FROM adverse_actions) USING (application_id)
    GROUP BY ALL
)
SELECT application_id, finding, status, actions, first_action_date
FROM (
    SELECT *, 'NO_ACTION' AS finding FROM cases WHERE status = 'AUTO_DECLINE' AND actions = 0
    UNION ALL SELECT *, 'NO_NOTICE' FROM cases WHERE actions > 0 AND notices = 0
    UNION ALL SELECT *, 'APPROVED_WITH_ACTION'
              FROM cases WHERE status = 'AUTO_APPROVE' AND actions > 0
    UNION ALL SELECT *, 'ACTION_TOO_EARLY' FROM cases WHERE early > 0
)
