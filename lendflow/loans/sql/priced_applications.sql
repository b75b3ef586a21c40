-- The rows of a table named applications, with their monthly payment and loan-to-value ratio.
-- A double is rounded by way of its text, which is its shortest decimal form.
SELECT *, interest_rate / 100 / 12 AS r, pow(1 + r, term_months) AS growth,
       CASE WHEN interest_rate IS NULL THEN NULL
            WHEN requested_amount <= 0 OR term_months <= 0 THEN 0
            WHEN interest_rate <= 0 THEN requested_amount / term_months
            ELSE round((requested_amount * (r * growth) / (growth - 1))
                       ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS monthly_payment,
       CASE WHEN collateral_value > 0
            THEN round((requested_amount / collateral_value)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
       END AS ltv_ratio
FROM applications
