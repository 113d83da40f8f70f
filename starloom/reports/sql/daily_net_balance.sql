WITH movements AS (
    SELECT currency_code, payment_date AS fecha, money AS money_in, 0 AS money_out
    FROM paid WHERE payment_date IS NOT NULL
    UNION ALL
    SELECT currency_code, debit_date, 0, money FROM disputed WHERE debit_date <> '1900-01-01'
)
SELECT currency_code, fecha, sum(money_in)::DECIMAL(28, 2) AS paid_amount,
    sum(money_out)::DECIMAL(28, 2) AS debited_amount,
    sum(money_in - money_out)::DECIMAL(28, 2) AS net_amount,
    (sum(sum(money_in - money_out)) OVER (PARTITION BY currency_code ORDER BY fecha))
        ::DECIMAL(28, 2) AS running_balance
FROM movements GROUP BY currency_code, fecha
