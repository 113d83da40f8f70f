SELECT currency_code, grouping(gateway_code) = 1 AS all_gateways, gateway_code,
    grouping(payment_method) = 1 AS all_methods, payment_method, count(*) AS payment_count,
    count(*) FILTER (is_credit = '1') AS credit_count,
    count(*) FILTER (is_debit = '1') AS debit_count,
    count(DISTINCT token_customer) AS customer_count, sum(money)::DECIMAL(28, 2) AS total_amount
FROM paid GROUP BY currency_code, CUBE (gateway_code, payment_method)
