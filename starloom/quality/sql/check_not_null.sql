WITH cells AS (
    SELECT 'payments' AS feed, payment_id AS source_id, payment_date,
        unnest(['currency_code', 'is_credit', 'is_debit']) AS column_name,
        unnest([currency_code, is_credit, is_debit]) AS text
    FROM payments
    UNION ALL
    SELECT 'chargebacks', chargebacks_id, payment_date, 'is_fraud', is_fraud FROM chargebacks
)
SELECT * EXCLUDE (text) FROM cells WHERE text IS NULL
