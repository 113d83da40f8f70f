WITH cells AS (
    SELECT feed, source_id,
        unnest(['currency_code', 'gateway_code', 'payment_method', 'token_customer',
            'is_credit', 'is_debit', 'is_fraud']) AS column_name,
        unnest([3, 20, 20, 50, 1, 1, 1])::BIGINT AS max_length,
        length(rtrim(unnest([currency_code, gateway_code, payment_method, token_customer,
            is_credit, is_debit, is_fraud]), ' ')) AS actual_length
    FROM staged
)
SELECT * FROM cells WHERE actual_length > max_length
