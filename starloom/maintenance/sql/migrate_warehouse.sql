WITH dates AS (
    SELECT id_tiempo, fecha, min(id_tiempo) OVER (PARTITION BY fecha) AS survivor FROM wh_tiempo_dim
),
facts AS (
    (SELECT 'fact_payments' AS fact_name, f.* RENAME (payment_id AS fact_id)
    FROM wh_fact_payments f LEFT JOIN dates ON id_tiempo = payment_date
    QUALIFY fecha IS NULL OR payment_date = min(payment_date) OVER (PARTITION BY fecha,
        currency_code, gateway_code, payment_method, token_customer, is_credit, is_debit, amount))
    UNION ALL BY NAME
    SELECT 'fact_chargebacks' AS fact_name, * RENAME (chargebacks_id AS fact_id)
    FROM wh_fact_chargebacks
)
SELECT fact_name, fact_id,
    p.survivor AS payment_date, n.survivor AS notification_date, d.survivor AS debit_date,
    c.code AS currency_code, g.code AS gateway_code, m.code AS payment_method,
    token_customer, amount
FROM facts f
LEFT JOIN dates p ON p.id_tiempo = f.payment_date
LEFT JOIN dates n ON n.id_tiempo = f.notification_date
LEFT JOIN dates d ON d.id_tiempo = f.debit_date
LEFT JOIN known_codes c ON c.kind = 'currency' AND c.code_id = f.currency_code
LEFT JOIN known_codes g ON g.kind = 'gateway' AND g.code_id = f.gateway_code
LEFT JOIN known_codes m ON m.kind = 'method' AND m.code_id = f.payment_method
