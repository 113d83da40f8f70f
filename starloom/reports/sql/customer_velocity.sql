SELECT payment_id, count(*) OVER week AS count_7d,
    (sum(money) OVER week)::DECIMAL(28, 2) AS amount_7d,
    payment_date - max(payment_date) OVER earlier AS days_since_previous
FROM paid
WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL AND currency_code IS NOT NULL
WINDOW
    week AS (PARTITION BY token_customer, currency_code ORDER BY payment_date
        RANGE INTERVAL 6 DAY PRECEDING),
    earlier AS (PARTITION BY token_customer, currency_code ORDER BY payment_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
