WITH notified AS (SELECT * FROM disputed WHERE notification_date <> '1900-01-01'),
calendar AS (
    SELECT currency_code, unnest((
        SELECT generate_series(min(notification_date), max(notification_date), INTERVAL 1 DAY)
        FROM notified
    ))::DATE AS fecha
    FROM (SELECT DISTINCT currency_code FROM notified)
)
SELECT c.currency_code, fecha, count(chargebacks_id) AS open_count,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS open_amount
FROM calendar c
LEFT JOIN notified n ON n.currency_code IS NOT DISTINCT FROM c.currency_code
    AND notification_date <= fecha AND coalesce(nullif(debit_date, '1900-01-01') > fecha, true)
GROUP BY c.currency_code, fecha
