SELECT payment_month, currency_code, count(payment_id) AS payment_count,
    count(chargebacks_id) AS chargeback_count, count(*) FILTER (is_fraud = '1') AS fraud_count,
    sum(if(payment_id IS NULL, 0, money))::DECIMAL(28, 2) AS paid_amount,
    sum(if(payment_id IS NULL, money, 0))::DECIMAL(28, 2) AS disputed_amount,
    chargeback_count / nullif(payment_count, 0) AS chargeback_rate,
    fraud_count / nullif(payment_count, 0) AS fraud_rate
FROM (SELECT * FROM paid UNION ALL BY NAME SELECT * FROM disputed)
WHERE payment_date IS NOT NULL GROUP BY payment_month, currency_code
