-- Each approved loan month by month, in cents: the interest, and what is owed before paying.
WITH RECURSIVE loans AS (
    SELECT application_id, term_months, amount_cents::HUGEINT AS principal,
           (round(monthly_payment::VARCHAR::DECIMAL(38, 20), 2) * 100)::HUGEINT AS level,
           (greatest(interest_rate, 0)::VARCHAR::DECIMAL(18, 4) * 10000)::HUGEINT AS rate
    FROM loan_application JOIN {{enrich_amounts}} USING (application_id)
    WHERE status = 'AUTO_APPROVE' AND requested_amount > 0 AND term_months > 0
      AND interest_rate IS NOT NULL
),
months AS (
    SELECT application_id, term_months, level, rate, 1 AS month,
           (principal * rate + 6000000) // 12000000 AS interest, principal + interest AS owed
    FROM loans
    UNION ALL
    SELECT application_id, term_months, level, rate, month + 1,
           ((owed - level) * rate + 6000000) // 12000000 AS accrued, owed - level + accrued
    FROM months
    WHERE month < term_months AND owed > level
)
SELECT *, if(month < term_months AND owed > level, level, owed) AS payment FROM months
