SELECT 'stg_' || feed || if(arrived_at < '2023-04-01', '_procesado', '') AS table_name,
    source_id, payment_date, token_customer, amount
FROM staged WHERE arrived_at >= '2023-01-01'
