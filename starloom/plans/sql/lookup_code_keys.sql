SELECT payment_id, currency_code, gateway_code, payment_method,
    (SELECT min(id_currency) FROM wh_divisa_dim d WHERE d.currency_code = p.currency_code)
        AS id_currency,
    (SELECT min(id_gateway) FROM wh_gateway_dim d WHERE d.gateway_code = p.gateway_code)
        AS id_gateway,
    (SELECT min(id_paymentmethod) FROM wh_metodopago_dim d
        WHERE d.payment_method = p.payment_method) AS id_paymentmethod
FROM payments p
