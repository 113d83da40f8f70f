SELECT feed, row_number() OVER (PARTITION BY feed) AS fact_id, source_id,
    paid_on AS payment_date, notified_on AS notification_date, debited_on AS debit_date,
    if(currency_id IS NULL, NULL, currency_code) AS currency_code,
    if(gateway_id IS NULL, NULL, gateway_code) AS gateway_code,
    if(method_id IS NULL, NULL, payment_method) AS payment_method,
    token_customer, is_credit, is_debit, is_fraud, amount
FROM landed WHERE fault IS NULL
