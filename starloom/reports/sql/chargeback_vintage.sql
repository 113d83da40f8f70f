WITH aged AS (
    SELECT *, date_diff('month', payment_month, date_trunc('month', notification_date)) AS age
    FROM disputed WHERE notification_date >= payment_date
),
cells AS (
    SELECT payment_month, count(*) AS payment_count, unnest(generate_series(0, date_diff(
        'month', payment_month, (SELECT date_trunc('month', max(notification_date)) FROM aged)
    ))) AS age_months
    FROM paid GROUP BY payment_month
)
SELECT payment_month, age_months, payment_count,
    count(*) FILTER (age = age_months) AS new_chargebacks,
    count(*) FILTER (age <= age_months) AS cumulative_chargebacks,
    cumulative_chargebacks / payment_count AS cumulative_rate
FROM cells LEFT JOIN aged USING (payment_month)
GROUP BY payment_month, age_months, payment_count
