WITH dated AS (SELECT * FROM paid WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL),
cohorts AS (
    SELECT token_customer, min(payment_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(payment_month)) AS cohort_size
    FROM dated GROUP BY token_customer
)
SELECT cohort_month, date_diff('month', cohort_month, payment_month) AS months_since,
    count(DISTINCT token_customer) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (token_customer)
GROUP BY cohort_month, months_since, cohort_size
