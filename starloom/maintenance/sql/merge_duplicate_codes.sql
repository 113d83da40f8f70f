WITH repaired AS (
    SELECT fact_name, fact_id, column_name, id, coalesce(survivor, id) AS new_id
    FROM stored_keys
    LEFT JOIN (
        SELECT dimension, id, min(id) OVER (PARTITION BY dimension, member) AS survivor
        FROM stored_members
    ) USING (dimension, id)
    WHERE dimension <> 'tiempo_dim'
)
SELECT fact_name, fact_id,
    max(new_id) FILTER (column_name = 'currency_code') AS currency_code,
    max(new_id) FILTER (column_name = 'gateway_code') AS gateway_code,
    max(new_id) FILTER (column_name = 'payment_method') AS payment_method,
    bool_or(new_id IS DISTINCT FROM id) AS changed
FROM repaired GROUP BY fact_name, fact_id
