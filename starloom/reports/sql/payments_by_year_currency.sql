SELECT year(payment_date) AS anio, currency_code, count(*) AS payment_count,
    sum(money)::DECIMAL(28, 2) AS total_amount
FROM paid WHERE payment_date IS NOT NULL GROUP BY anio, currency_code
