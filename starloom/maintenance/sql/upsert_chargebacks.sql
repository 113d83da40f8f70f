SELECT * EXCLUDE (arrived_at) FROM chargebacks
WHERE chargebacks_id IS NOT NULL AND length(rtrim(is_fraud, ' ')) <= 1
    AND (length(rtrim(currency_code, ' ')) > 3 OR length(rtrim(token_customer, ' ')) > 50) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY chargebacks_id ORDER BY
    arrived_at DESC, payment_date DESC NULLS LAST, notification_date DESC NULLS LAST,
    debit_date DESC NULLS LAST, currency_code DESC NULLS LAST, token_customer DESC NULLS LAST,
    amount DESC NULLS LAST, is_fraud DESC) = 1
