SELECT paid_on AS payment_date, currency_code, count(*) AS payment_count,
    sum(money)::DECIMAL(28, 2) AS total_amount
FROM staged WHERE feed = 'payments' AND paid_on IS NOT NULL GROUP BY paid_on, currency_code
