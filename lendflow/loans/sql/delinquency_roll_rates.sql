WITH bills AS (
    SELECT loan_id, due_date, max(days_past_due) AS late,
           CASE WHEN late > 90 THEN 'OVER_90' WHEN late > 60 THEN 'OVER_60'
                WHEN late > 30 THEN 'OVER_30' ELSE 'UP_TO_30' END AS band
    FROM loan_balance
    GROUP BY 1, 2
),
counted AS (
    SELECT date_trunc('month', a.due_date)::DATE AS due_month, a.band AS from_band,
           b.band AS to_band, count(*) AS moves
    FROM bills a ASOF JOIN bills b ON a.loan_id = b.loan_id AND a.due_date < b.due_date
    GROUP BY ALL
)
SELECT * EXCLUDE (n), ((20000 * moves + n) // (2 * n)) / 10000 AS roll_rate
FROM (SELECT *, sum(moves) OVER (PARTITION BY due_month, from_band) AS n FROM counted)
