SELECT id AS id_paymentmethod, code AS payment_method FROM fresh_codes WHERE kind = 'method'
