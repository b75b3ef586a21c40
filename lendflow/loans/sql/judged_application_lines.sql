-- Every record line with its fields f, and the reason and column if it is rejected.
WITH lines AS (FROM daily_applications),
faults AS (
    SELECT *,
           list_min([i FOR i IN [1, 2, 3, 4, 5, 9, 10, 11, 12] IF f[i] IS NULL]) AS missing,
           list_min(
               [i FOR i IN [4, 6, 8, 9] IF NOT regexp_full_match(f[i], ' *-?\d+(\.\d+)? *')]
               || [i FOR i IN [5, 10]
                   IF NOT regexp_full_match(f[i], ' *-?\d+ *') OR try_cast(f[i] AS INT) IS NULL]
               || [i FOR i IN [11] IF NOT regexp_full_match(f[i], ' *\d{4}-\d\d-\d\d *')
                   OR coalesce(year(try_cast(f[i] AS DATE)), 0) < 1]) AS mistyped
    FROM {{split_lines}}
)
SELECT *,
       CASE WHEN len(f) IS DISTINCT FROM 12 THEN 'MALFORMED' WHEN missing > 0 THEN 'MISSING_VALUE'
            WHEN mistyped > 0 THEN 'BAD_TYPE' WHEN f[6] IS NULL THEN 'MISSING_RATE' END AS reason,
       CASE WHEN reason != 'MALFORMED' THEN [
           'application_id', 'customer_id', 'loan_type', 'requested_amount', 'term_months',
           'interest_rate', 'collateral_type', 'collateral_value', 'annual_income', 'credit_score',
           'application_date', 'status'
       ][coalesce(missing, mistyped, 6)] END AS column_name
FROM faults
