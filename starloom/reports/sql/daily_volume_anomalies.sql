WITH daily AS (
    SELECT gateway_code, payment_date AS fecha, count(*) AS n FROM paid
    WHERE gateway_code IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT gateway_code,
        unnest((SELECT generate_series(min(fecha), max(fecha), INTERVAL 1 DAY) FROM daily))::DATE
            AS fecha
    FROM (SELECT DISTINCT gateway_code FROM daily)
),
histories AS (
    SELECT gateway_code, fecha, coalesce(n, 0) AS payment_count,
        list(coalesce(n, 0)) OVER (PARTITION BY gateway_code ORDER BY fecha
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM calendar LEFT JOIN daily USING (gateway_code, fecha)
)
SELECT gateway_code, fecha, payment_count, list_avg(earlier) AS baseline,
    if(list_unique(earlier) > 1, (payment_count - baseline) / list_stddev_pop(earlier), NULL)
        AS z_score
FROM histories WHERE len(earlier) = 28
