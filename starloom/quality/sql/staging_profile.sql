WITH fields(feed, names) AS (VALUES
    ('payments', ['payment_id', 'payment_date', 'amount', 'currency_code', 'gateway_code',
        'payment_method', 'token_customer', 'is_credit', 'is_debit']),
    ('chargebacks', ['chargebacks_id', 'payment_date', 'amount', 'notification_date', 'debit_date',
        'currency_code', 'token_customer', 'is_fraud'])
),
cells AS (
    SELECT feed, unnest(names) AS column_name, unnest(
        [source_id::VARCHAR, payment_date::VARCHAR, if(amount = 0, 0, amount)::VARCHAR] || if(
            feed = 'payments',
            [currency_code, gateway_code, payment_method, token_customer, is_credit, is_debit],
            [notification_date::VARCHAR, debit_date::VARCHAR,
                currency_code, token_customer, is_fraud]
        )) AS text
    FROM staged JOIN fields USING (feed)
),
frequencies AS (SELECT feed, column_name, text, count(*) AS n FROM cells GROUP BY ALL)
SELECT feed, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count, count(text) AS distinct_count,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
    if(regexp_matches(column_name, '(_id|_date|amount)$'), NULL, max(length(text))) AS max_length
FROM (SELECT feed, unnest(names) AS column_name FROM fields)
LEFT JOIN frequencies USING (feed, column_name)
GROUP BY feed, column_name
