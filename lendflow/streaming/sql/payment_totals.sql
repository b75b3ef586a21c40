SELECT payment_date, payment_method, count(*) AS payments,
       sum(payment_amount::VARCHAR::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount_total,
       count(*) FILTER (received_at::DATE > payment_date) AS late_payments
FROM (SELECT DISTINCT * FROM incoming_payments)
GROUP BY ALL
