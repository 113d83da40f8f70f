SELECT c.* EXCLUDE (arrived_at) REPLACE (if(debit_date = 0, 19000101, debit_date) AS debit_date),
    count(*) OVER (PARTITION BY chargebacks_id) AS times_sent
FROM chargebacks c WHERE chargebacks_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chargebacks_id ORDER BY
    arrived_at DESC, payment_date DESC NULLS LAST, notification_date DESC NULLS LAST,
    c.debit_date DESC NULLS LAST, currency_code DESC NULLS LAST, token_customer DESC NULLS LAST,
    amount DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1
