SELECT file_name, source_id AS chargebacks_id, payment_date, notification_date, debit_date,
    currency_code, token_customer, amount, is_fraud
FROM landed WHERE feed = 'chargebacks'
