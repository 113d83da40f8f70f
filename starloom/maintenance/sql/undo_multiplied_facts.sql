SELECT payment_id, fecha, payment_date AS date_key,
    min(payment_date) OVER (PARTITION BY fecha, currency_code, gateway_code, payment_method,
        token_customer, is_credit, is_debit, amount) AS kept_date_key,
    amount
FROM wh_fact_payments JOIN wh_tiempo_dim ON id_tiempo = payment_date
WHERE fecha IS NOT NULL
QUALIFY date_key > kept_date_key
