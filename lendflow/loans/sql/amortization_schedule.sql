SELECT application_id, (level::BIGINT * 0.01)::DECIMAL(18, 2) AS level_payment,
       max(month) AS months,
       (arg_max(payment, month)::BIGINT * 0.01)::DECIMAL(18, 2) AS final_payment,
       (sum(interest)::BIGINT * 0.01)::DECIMAL(18, 2) AS total_interest
FROM {{monthly_repayments}}
GROUP BY application_id, level
