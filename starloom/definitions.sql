WITH
-- The files that belong to a feed, and their non-blank lines.
routed_files AS NOT MATERIALIZED (
    SELECT file_id, folder AS feed, file_name, arrived_at FROM feed_files
    WHERE folder IN ('payments', 'chargebacks') AND ends_with(file_name, '.csv')
),
routed_lines AS NOT MATERIALIZED (
    SELECT * FROM routed_files JOIN feed_lines USING (file_id) WHERE trim(line_text, ' ') <> ''
),
-- Each line with its fields as the list `f`, and why it is `malformed`, if it is.
split_lines AS NOT MATERIALIZED (
    SELECT *, [
        if(text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
            NULL, text)
        FOR text IN [
            if(raw[1] = '"', replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"'), raw)
            FOR raw IN regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"?|[^;]*)', 1)
        ]
    ] AS f
    FROM routed_lines
),
checked_lines AS NOT MATERIALIZED (
    SELECT *, if(feed = 'payments', f[9], f[7]) AS amount_text,
        CASE
            WHEN len(f) <> if(feed = 'payments', 9, 8) THEN 'field_count'
            WHEN len([
                n FOR n IN if(feed = 'payments', [f[1], f[5]], f[1:4])
                IF NOT regexp_full_match(n, ' *[+-]?\d+ *')
                    OR n IS NOT NULL AND try_cast(n AS BIGINT) IS NULL
            ]) > 0 THEN 'bad_number'
            WHEN amount_text IS NOT NULL AND (
                regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(amount_text AS DOUBLE))
            ) IS NOT TRUE THEN 'bad_number'
        END AS malformed
    FROM split_lines
),
-- The typed rows of both feeds: those that are staged, and the well-formed lines that have landed.
typed_rows AS NOT MATERIALIZED (
    SELECT 'staged' AS origin, 'payments' AS feed, * RENAME (payment_id AS source_id) FROM payments
    UNION ALL BY NAME
    SELECT 'staged' AS origin, 'chargebacks' AS feed, * RENAME (chargebacks_id AS source_id)
    FROM chargebacks
    UNION ALL BY NAME
    SELECT 'landed' AS origin, feed, file_id, file_name, arrived_at, line_text,
        try_cast(f[1] AS BIGINT) AS source_id, f[2] AS currency_code, f[3] AS gateway_code,
        f[4] AS payment_method, try_cast(f[5] AS BIGINT) AS payment_date, f[6] AS token_customer,
        f[7] AS is_credit, f[8] AS is_debit, try_cast(f[9] AS DOUBLE) AS amount
    FROM checked_lines WHERE malformed IS NULL AND feed = 'payments'
    UNION ALL BY NAME
    SELECT 'landed' AS origin, feed, file_id, file_name, arrived_at, line_text,
        try_cast(f[1] AS BIGINT) AS source_id, try_cast(f[2] AS BIGINT) AS payment_date,
        try_cast(f[3] AS BIGINT) AS notification_date, try_cast(f[4] AS BIGINT) AS debit_date,
        f[5] AS currency_code, f[6] AS token_customer, try_cast(f[7] AS DOUBLE) AS amount,
        f[8] AS is_fraud
    FROM checked_lines WHERE malformed IS NULL AND feed = 'chargebacks'
),
-- Those rows with their dates, rounded amount, fixed code ids and first fault.
dated_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN payment_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(payment_date::VARCHAR, '%Y%m%d')::DATE END AS paid_on,
        CASE WHEN notification_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(notification_date::VARCHAR, '%Y%m%d')::DATE END AS notified_on,
        CASE WHEN debit_date = 0 THEN DATE '1900-01-01'
            WHEN debit_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(debit_date::VARCHAR, '%Y%m%d')::DATE END AS debited_on,
        if(abs(amount) < 1e16, amount, 0)::VARCHAR::DECIMAL(28, 2) AS money
    FROM typed_rows
),
checked AS NOT MATERIALIZED (
    SELECT r.*, c.code_id AS currency_id, g.code_id AS gateway_id, m.code_id AS method_id,
        CASE
            WHEN paid_on IS NULL
                OR notification_date IS NOT NULL AND notified_on IS NULL
                OR debit_date IS NOT NULL AND debited_on IS NULL THEN 'bad_date'
            WHEN if(feed = 'payments', is_credit || is_debit, is_fraud) IS NULL THEN 'missing_flag'
            WHEN length(rtrim(currency_code, ' ')) > 3 OR length(rtrim(token_customer, ' ')) > 50
                OR length(rtrim(gateway_code, ' ')) > 20 OR length(rtrim(payment_method, ' ')) > 20
                OR length(rtrim(is_credit, ' ')) > 1 OR length(rtrim(is_debit, ' ')) > 1
                OR length(rtrim(is_fraud, ' ')) > 1 THEN 'too_long'
        END AS fault
    FROM dated_rows r
    LEFT JOIN known_codes c ON c.kind = 'currency' AND c.code = r.currency_code
    LEFT JOIN known_codes g ON g.kind = 'gateway' AND g.code = r.gateway_code
    LEFT JOIN known_codes m ON m.kind = 'method' AND m.code = r.payment_method
),
staged AS NOT MATERIALIZED (SELECT * FROM checked WHERE origin = 'staged'),
landed AS NOT MATERIALIZED (SELECT * FROM checked WHERE origin = 'landed'),
loadable AS (SELECT * FROM staged WHERE fault IS NULL),
-- The dimension members that the loadable staged rows mention.
batch_dates AS (
    SELECT paid_on AS fecha FROM loadable
    UNION SELECT notified_on FROM loadable WHERE feed = 'chargebacks'
    UNION SELECT debited_on FROM loadable WHERE debited_on IS NOT NULL
),
batch_codes AS (
    SELECT 'currency' AS kind, currency_code AS code FROM loadable
    WHERE feed = 'chargebacks' OR gateway_code IS NOT NULL
    UNION SELECT 'gateway', gateway_code FROM loadable WHERE gateway_code IS NOT NULL
    UNION SELECT 'method', payment_method FROM loadable WHERE payment_method IS NOT NULL
),
-- The dimensions that these members give in an empty warehouse.
fresh_dates AS (
    SELECT row_number() OVER (ORDER BY fecha NULLS LAST) AS id_tiempo, fecha FROM batch_dates
),
fresh_codes AS (
    SELECT kind, code, code_id AS id FROM known_codes
    UNION ALL
    SELECT kind, code, row_number() OVER (PARTITION BY kind ORDER BY code NULLS LAST)
        + (SELECT coalesce(max(code_id), 0) FROM known_codes k WHERE k.kind = unseen.kind)
    FROM (SELECT kind, code FROM batch_codes EXCEPT SELECT kind, code FROM known_codes) unseen
),
-- The stored time dimension after the batch's dates are merged in.
merged_dates AS (
    SELECT id_tiempo, fecha, false AS is_new FROM wh_tiempo_dim
    UNION ALL
    SELECT row_number() OVER (ORDER BY fecha NULLS LAST)
        + (SELECT coalesce(max(id_tiempo), 0) FROM wh_tiempo_dim), fecha, true
    FROM (SELECT fecha FROM batch_dates EXCEPT SELECT fecha FROM wh_tiempo_dim)
),
-- All stored dimension rows, and all key values in both stored facts.
stored_members AS (
    SELECT 'tiempo_dim' AS dimension, 'date' AS kind, id_tiempo AS id, fecha::VARCHAR AS member
    FROM wh_tiempo_dim
    UNION ALL SELECT 'divisa_dim', 'currency', id_currency, currency_code FROM wh_divisa_dim
    UNION ALL SELECT 'gateway_dim', 'gateway', id_gateway, gateway_code FROM wh_gateway_dim
    UNION ALL SELECT 'metodopago_dim', 'method', id_paymentmethod, payment_method
    FROM wh_metodopago_dim
),
stored_keys AS (
    SELECT 'fact_payments' AS fact_name, payment_id AS fact_id,
        unnest(['payment_date', 'currency_code', 'gateway_code', 'payment_method']) AS column_name,
        unnest(['tiempo_dim', 'divisa_dim', 'gateway_dim', 'metodopago_dim']) AS dimension,
        unnest([payment_date, currency_code, gateway_code, payment_method]) AS id
    FROM wh_fact_payments
    UNION ALL
    SELECT 'fact_chargebacks', chargebacks_id,
        unnest(['payment_date', 'notification_date', 'debit_date', 'currency_code']),
        unnest(['tiempo_dim', 'tiempo_dim', 'tiempo_dim', 'divisa_dim']),
        unnest([payment_date, notification_date, debit_date, currency_code])
    FROM wh_fact_chargebacks
),
-- The stored facts, decoded.
paid AS NOT MATERIALIZED (
    SELECT payment_id, t.fecha AS payment_date, c.currency_code, g.gateway_code, m.payment_method,
        token_customer, is_credit, is_debit, amount,
        date_trunc('month', t.fecha)::DATE AS payment_month,
        if(abs(amount) < 1e16, amount, 0)::VARCHAR::DECIMAL(28, 2) AS money
    FROM wh_fact_payments f
    LEFT JOIN wh_tiempo_dim t ON t.id_tiempo = f.payment_date
    LEFT JOIN wh_divisa_dim c ON c.id_currency = f.currency_code
    LEFT JOIN wh_gateway_dim g ON g.id_gateway = f.gateway_code
    LEFT JOIN wh_metodopago_dim m ON m.id_paymentmethod = f.payment_method
),
disputed AS NOT MATERIALIZED (
    SELECT chargebacks_id, p.fecha AS payment_date, n.fecha AS notification_date,
        d.fecha AS debit_date, c.currency_code, token_customer, amount, is_fraud,
        date_trunc('month', p.fecha)::DATE AS payment_month,
        if(abs(amount) < 1e16, amount, 0)::VARCHAR::DECIMAL(28, 2) AS money
    FROM wh_fact_chargebacks f
    LEFT JOIN wh_tiempo_dim p ON p.id_tiempo = f.payment_date
    LEFT JOIN wh_tiempo_dim n ON n.id_tiempo = f.notification_date
    LEFT JOIN wh_tiempo_dim d ON d.id_tiempo = f.debit_date
    LEFT JOIN wh_divisa_dim c ON c.id_currency = f.currency_code
)
