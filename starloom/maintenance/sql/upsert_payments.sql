SELECT * EXCLUDE (arrived_at) FROM payments
WHERE payment_id IS NOT NULL AND length(rtrim(currency_code, ' ')) <= 3
    AND length(rtrim(is_credit, ' ')) <= 1 AND length(rtrim(is_debit, ' ')) <= 1
    AND (length(rtrim(gateway_code, ' ')) > 20 OR length(rtrim(payment_method, ' ')) > 20
        OR length(rtrim(token_customer, ' ')) > 50) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY
    arrived_at DESC, currency_code DESC, gateway_code DESC NULLS LAST,
    payment_method DESC NULLS LAST, payment_date DESC NULLS LAST, token_customer DESC NULLS LAST,
    is_credit DESC, is_debit DESC, amount DESC NULLS LAST) = 1
