WITH date_keys AS (SELECT fecha, min(id_tiempo) AS id FROM merged_dates GROUP BY fecha),
existing AS (
    SELECT 'payments' AS feed, * EXCLUDE (is_credit, is_debit) RENAME (payment_id AS fact_id)
    FROM wh_fact_payments
    UNION ALL BY NAME
    SELECT 'chargebacks' AS feed, * EXCLUDE (is_fraud) RENAME (chargebacks_id AS fact_id)
    FROM wh_fact_chargebacks
)
SELECT feed,
    row_number() OVER (PARTITION BY feed)
        + (SELECT coalesce(max(e.fact_id), 0) FROM existing e WHERE e.feed = l.feed) AS fact_id,
    true AS is_new, source_id, p.id AS payment_date, n.id AS notification_date, d.id AS debit_date,
    currency_id AS currency_code, gateway_id AS gateway_code, method_id AS payment_method,
    token_customer, amount
FROM loadable l
LEFT JOIN date_keys p ON p.fecha = paid_on
LEFT JOIN date_keys n ON n.fecha = notified_on
LEFT JOIN date_keys d ON d.fecha = debited_on
UNION ALL BY NAME
SELECT *, false AS is_new FROM existing
