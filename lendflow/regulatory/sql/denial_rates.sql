SELECT coalesce(nullif(upper(
                regexp_replace(state_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''),
                'UNKNOWN') AS state_code,
       income_bracket, count(*) AS applications,
       count(*) FILTER (action_taken IN ('DENIED', 'AUTO_DECLINE')) AS denied,
       count(*) FILTER (action_taken = 'AUTO_APPROVE') AS approved,
       ((20000 * denied + applications) // (2 * applications)) / 10000 AS denial_rate,
       ((20000 * approved + applications) // (2 * applications)) / 10000 AS approval_rate
FROM {{cfpb_extract}}
GROUP BY 1, 2
