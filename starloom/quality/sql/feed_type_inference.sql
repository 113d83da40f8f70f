WITH cells AS (
    SELECT feed, file_id, file_name, unnest(f) AS text, unnest(if(feed = 'payments',
        ['payment_id', 'currency_code', 'gateway_code', 'payment_method', 'payment_date',
            'token_customer', 'is_credit', 'is_debit', 'amount'],
        ['chargebacks_id', 'payment_date', 'notification_date', 'debit_date', 'currency_code',
            'token_customer', 'amount', 'is_fraud'])) AS column_name
    FROM checked_lines WHERE malformed IS DISTINCT FROM 'field_count'
)
SELECT feed, file_name, column_name,
    CASE
        WHEN bool_and(try_cast(text AS BIGINT) IS NOT NULL
            AND regexp_full_match(text, ' *[+-]?\d+ *')) THEN 'bigint'
        WHEN bool_and(text IS NULL OR isfinite(try_cast(text AS DOUBLE)) IS TRUE
            AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    CASE WHEN column_name = 'amount' THEN 'double'
        WHEN regexp_matches(column_name, '_(id|date)$') THEN 'bigint'
        ELSE 'string' END AS declared_type,
    count(*) - count(text) AS null_count
FROM cells GROUP BY feed, file_id, file_name, column_name
