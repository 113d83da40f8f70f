SELECT payment_id, payment_date AS fecha, year(payment_date) AS anio, month(payment_date) AS mes,
    currency_code, gateway_code, payment_method, token_customer, is_credit, is_debit, amount
FROM paid
