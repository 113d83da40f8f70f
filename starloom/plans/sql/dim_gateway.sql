SELECT id AS id_gateway, code AS gateway_code FROM fresh_codes WHERE kind = 'gateway'
