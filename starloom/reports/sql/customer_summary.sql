WITH p AS (
    SELECT token_customer, currency_code, count(*) AS n, sum(money) AS total,
        min(payment_date) AS first_payment, max(payment_date) AS last_payment
    FROM paid WHERE token_customer IS NOT NULL GROUP BY ALL
),
c AS (
    SELECT token_customer, currency_code, count(*) AS n, sum(money) AS total,
        count(*) FILTER (is_fraud = '1') AS frauds
    FROM disputed WHERE token_customer IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.token_customer, c.token_customer) AS token_customer,
    coalesce(p.currency_code, c.currency_code) AS currency_code,
    coalesce(p.n, 0) AS payment_count, coalesce(c.n, 0) AS chargeback_count,
    coalesce(frauds, 0) AS fraud_count, coalesce(p.total, 0)::DECIMAL(28, 2) AS paid_amount,
    coalesce(c.total, 0)::DECIMAL(28, 2) AS disputed_amount,
    (paid_amount - disputed_amount)::DECIMAL(28, 2) AS net_amount, first_payment, last_payment
FROM p FULL JOIN c
    ON p.token_customer = c.token_customer AND p.currency_code IS NOT DISTINCT FROM c.currency_code
