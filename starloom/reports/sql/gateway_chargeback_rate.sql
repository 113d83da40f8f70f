SELECT gateway_code, payment_method, count(DISTINCT payment_id) AS payment_count,
    count(DISTINCT payment_id) FILTER (chargebacks_id IS NOT NULL) AS disputed_count,
    count(DISTINCT payment_id) FILTER (is_fraud = '1') AS fraud_count,
    disputed_count / payment_count AS dispute_rate
FROM paid LEFT JOIN disputed USING (token_customer, amount, currency_code, payment_date)
GROUP BY gateway_code, payment_method
