SELECT row_number() OVER () AS payment_id, source_id, currency_id AS currency_code,
    gateway_id AS gateway_code, method_id AS payment_method, id_tiempo AS payment_date,
    token_customer, is_credit, is_debit, amount
FROM loadable JOIN fresh_dates ON fecha = paid_on
WHERE feed = 'payments'
