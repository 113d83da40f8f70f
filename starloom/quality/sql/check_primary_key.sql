SELECT feed, source_id, count(*) AS row_count,
    count(DISTINCT (currency_code, gateway_code, payment_method, payment_date, notification_date,
        debit_date, token_customer, is_credit, is_debit, is_fraud, amount)) AS version_count
FROM staged GROUP BY feed, source_id
HAVING count(*) > 1 OR source_id IS NULL
