WITH repaired AS (
    SELECT fact_name, fact_id, column_name, id, coalesce(survivor, id) AS new_id
    FROM stored_keys
    LEFT JOIN (
        SELECT id_tiempo AS id, min(id_tiempo) OVER (PARTITION BY fecha) AS survivor
        FROM wh_tiempo_dim
    ) USING (id)
    WHERE dimension = 'tiempo_dim'
)
SELECT fact_name, fact_id,
    max(new_id) FILTER (column_name = 'payment_date') AS payment_date,
    max(new_id) FILTER (column_name = 'notification_date') AS notification_date,
    max(new_id) FILTER (column_name = 'debit_date') AS debit_date,
    bool_or(new_id IS DISTINCT FROM id) AS changed
FROM repaired GROUP BY fact_name, fact_id
