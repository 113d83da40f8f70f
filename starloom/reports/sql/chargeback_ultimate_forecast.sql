WITH aged AS (
    SELECT payment_month,
        date_diff('month', payment_month, date_trunc('month', notification_date)) AS age,
        date_diff('month', payment_month, date_trunc('month', max(notification_date) OVER ()))
            AS age_months
    FROM disputed WHERE notification_date >= payment_date
),
factors AS (
    SELECT a,
        coalesce(count(*) FILTER (age <= a + 1) / nullif(count(*) FILTER (age <= a), 0), 1) AS f
    FROM (SELECT unnest(range(max(age_months))) AS a FROM aged) JOIN aged ON age_months >= a + 1
    GROUP BY a
)
SELECT payment_month, age_months, count(*) AS reported,
    count(*) * (SELECT coalesce(product(f), 1) FROM factors WHERE a >= age_months) AS ultimate
FROM aged GROUP BY payment_month, age_months
