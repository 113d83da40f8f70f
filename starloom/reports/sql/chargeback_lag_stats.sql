WITH lags AS (
    SELECT currency_code, is_fraud, 'to_notification' AS stage,
        notification_date - payment_date AS n
    FROM disputed WHERE notification_date <> '1900-01-01' AND payment_date <> '1900-01-01'
    UNION ALL
    SELECT currency_code, is_fraud, 'to_debit', debit_date - notification_date
    FROM disputed WHERE notification_date <> '1900-01-01' AND debit_date <> '1900-01-01'
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY currency_code, is_fraud, stage ORDER BY n) AS covered
    FROM lags
)
SELECT currency_code, is_fraud, stage, count(*) AS chargeback_count, avg(n) AS mean_days,
    min(n) FILTER (covered >= 0.5) AS median_days, min(n) FILTER (covered >= 0.9) AS p90_days,
    max(n) AS max_days
FROM ranked GROUP BY currency_code, is_fraud, stage
