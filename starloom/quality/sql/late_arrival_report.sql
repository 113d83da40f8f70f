WITH delays AS (
    SELECT feed, date_trunc('month', arrived_at)::DATE AS arrival_month,
        arrived_at::DATE - if(feed = 'payments', paid_on, notified_on) AS delay
    FROM staged WHERE delay IS NOT NULL
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed, arrival_month ORDER BY delay) AS covered
    FROM delays
)
SELECT feed, arrival_month, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    count(*) FILTER (delay < 0) AS future_rows, max(delay) AS max_delay,
    min(delay) FILTER (covered >= 0.95) AS p95_delay
FROM ranked GROUP BY feed, arrival_month
