SELECT source_id,
    (SELECT code FROM fresh_codes WHERE kind = 'currency' AND code = l.currency_code)
        AS currency_code,
    gateway_code, payment_method, paid_on AS payment_date,
    token_customer, is_credit, is_debit, amount
FROM loadable l WHERE feed = 'payments'
