SELECT id AS id_currency, code AS currency_code FROM fresh_codes WHERE kind = 'currency'
