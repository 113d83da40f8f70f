WITH totals(table_name, row_count, total) AS (
    SELECT 'tiempo_dim', count(*), NULL FROM batch_dates
    UNION ALL SELECT 'divisa_dim', count(*), NULL FROM fresh_codes WHERE kind = 'currency'
    UNION ALL SELECT 'gateway_dim', count(*), NULL FROM fresh_codes WHERE kind = 'gateway'
    UNION ALL SELECT 'metodopago_dim', count(*), NULL FROM fresh_codes WHERE kind = 'method'
    UNION ALL SELECT 'fact_payments', count(*), coalesce(sum(money), 0)
    FROM loadable WHERE feed = 'payments'
    UNION ALL SELECT 'fact_chargebacks', count(*), coalesce(sum(money), 0)
    FROM loadable WHERE feed = 'chargebacks'
)
SELECT table_name, row_count, row_count AS distinct_ids, total::DECIMAL(28, 2) AS total_amount
FROM totals
