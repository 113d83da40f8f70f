SELECT payment_id, token_customer, p.payment_date, count(*) AS earlier_frauds,
    max(notification_date) AS last_fraud_date, p.payment_date - last_fraud_date AS days_since
FROM paid p JOIN disputed USING (token_customer)
WHERE is_fraud = '1' AND notification_date < p.payment_date
GROUP BY payment_id, token_customer, p.payment_date
