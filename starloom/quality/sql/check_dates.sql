WITH cells AS (
    SELECT feed, source_id, 'payment_date' AS column_name, payment_date AS raw_value,
        CASE WHEN payment_date IS NULL THEN 'missing'
            WHEN paid_on IS NULL THEN 'not_a_date' END AS problem
    FROM staged
    UNION ALL
    SELECT feed, source_id, 'notification_date', notification_date,
        CASE WHEN notified_on IS NULL THEN 'not_a_date'
            WHEN notified_on < paid_on THEN 'before_payment' END
    FROM staged WHERE notification_date IS NOT NULL
    UNION ALL
    SELECT feed, source_id, 'debit_date', debit_date,
        CASE WHEN debited_on IS NULL THEN 'not_a_date'
            WHEN debited_on < notified_on THEN 'before_notification' END
    FROM staged WHERE debit_date NOT IN (0, 19000101)
)
SELECT * FROM cells WHERE problem IS NOT NULL
