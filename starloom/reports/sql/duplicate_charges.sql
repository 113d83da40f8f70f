SELECT token_customer, paid_on AS payment_date, currency_code, gateway_code, payment_method, amount,
    count(DISTINCT source_id) AS charge_count,
    min(source_id) AS first_payment_id, max(source_id) AS last_payment_id
FROM staged
WHERE feed = 'payments' AND token_customer IS NOT NULL AND currency_code IS NOT NULL
    AND paid_on IS NOT NULL AND isfinite(amount) AND amount > 0
GROUP BY token_customer, paid_on, currency_code, gateway_code, payment_method, amount
HAVING charge_count >= 2
