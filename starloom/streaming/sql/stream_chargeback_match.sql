SELECT chargebacks_id, payment_id, token_customer, currency_code, payment_date, amount
FROM chargebacks c JOIN payments p USING (token_customer, currency_code, payment_date, amount)
WHERE c.arrived_at BETWEEN p.arrived_at - INTERVAL 30 DAY AND p.arrived_at + INTERVAL 180 DAY
