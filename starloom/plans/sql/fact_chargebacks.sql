SELECT row_number() OVER () AS chargebacks_id, source_id, p.id_tiempo AS payment_date,
    n.id_tiempo AS notification_date, d.id_tiempo AS debit_date, currency_id AS currency_code,
    token_customer, amount, is_fraud
FROM loadable
LEFT JOIN fresh_dates p ON p.fecha = paid_on
LEFT JOIN fresh_dates n ON n.fecha = notified_on
LEFT JOIN fresh_dates d ON d.fecha = debited_on
WHERE feed = 'chargebacks'
