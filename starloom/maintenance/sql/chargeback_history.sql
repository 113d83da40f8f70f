WITH observed AS (
    SELECT *, (debit_date, amount, is_fraud) AS state FROM chargebacks
    WHERE chargebacks_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chargebacks_id, arrived_at
        ORDER BY debit_date DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM observed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY chargebacks_id ORDER BY arrived_at)
)
SELECT chargebacks_id, row_number() OVER in_time AS version, debit_date, amount, is_fraud,
    arrived_at AS valid_from, lead(arrived_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY chargebacks_id ORDER BY arrived_at)
