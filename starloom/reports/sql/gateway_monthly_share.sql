WITH monthly AS (
    SELECT payment_month, gateway_code, count(*) AS n
    FROM paid WHERE payment_date IS NOT NULL GROUP BY ALL
)
SELECT m.payment_month, m.gateway_code, m.n AS payment_count,
    m.n / sum(m.n) OVER (PARTITION BY m.payment_month) AS share,
    coalesce(p.n, 0) AS previous_count, (m.n - p.n) / p.n AS growth
FROM monthly m
LEFT JOIN monthly p ON p.gateway_code IS NOT DISTINCT FROM m.gateway_code
    AND p.payment_month + INTERVAL 1 MONTH = m.payment_month
