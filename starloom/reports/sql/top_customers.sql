SELECT year(payment_date) AS anio, currency_code,
    row_number() OVER (PARTITION BY anio, currency_code ORDER BY sum(money) DESC, token_customer)
        AS position,
    token_customer, count(*) AS payment_count, sum(money)::DECIMAL(28, 2) AS total_amount
FROM paid
WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL AND currency_code IS NOT NULL
GROUP BY anio, currency_code, token_customer
QUALIFY position <= 10
