WITH ids(table_name, column_name, id) AS (
    SELECT 'fact_payments', 'payment_id', payment_id FROM wh_fact_payments
    UNION ALL SELECT 'fact_chargebacks', 'chargebacks_id', chargebacks_id FROM wh_fact_chargebacks
    UNION ALL SELECT 'tiempo_dim', 'id_tiempo', id_tiempo FROM wh_tiempo_dim
    UNION ALL SELECT 'divisa_dim', 'id_currency', id_currency FROM wh_divisa_dim
    UNION ALL SELECT 'gateway_dim', 'id_gateway', id_gateway FROM wh_gateway_dim
    UNION ALL SELECT 'metodopago_dim', 'id_paymentmethod', id_paymentmethod FROM wh_metodopago_dim
),
broken AS (
    SELECT table_name, column_name, 'primary_key' AS rule FROM ids
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT 'fact_payments', 'is_credit', 'not_null' FROM wh_fact_payments WHERE is_credit IS NULL
    UNION ALL
    SELECT 'fact_payments', 'is_debit', 'not_null' FROM wh_fact_payments WHERE is_debit IS NULL
    UNION ALL
    SELECT 'fact_chargebacks', 'is_fraud', 'not_null'
    FROM wh_fact_chargebacks WHERE is_fraud IS NULL
    UNION ALL
    SELECT fact_name, column_name, 'foreign_key'
    FROM stored_keys ANTI JOIN stored_members USING (dimension, id) WHERE id IS NOT NULL
)
SELECT table_name, column_name, rule, count(*) AS row_count FROM broken GROUP BY ALL
