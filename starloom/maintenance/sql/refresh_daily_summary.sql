WITH all_payments AS (
    SELECT payment_date, currency_code, money, false AS is_new
    FROM paid WHERE payment_date IS NOT NULL
    UNION ALL
    SELECT paid_on, if(currency_id IS NULL, NULL, currency_code), money, true
    FROM loadable WHERE feed = 'payments'
)
SELECT payment_date, currency_code, count(*) AS payment_count,
    sum(money)::DECIMAL(28, 2) AS total_amount,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM all_payments GROUP BY payment_date, currency_code
