WITH batched AS (
    SELECT *, if(arrived_at < '2023-01-01', 1, 2)::BIGINT AS batch_id FROM loadable
),
mentions AS (
    SELECT batch_id, paid_on AS fecha FROM batched
    UNION SELECT batch_id, notified_on FROM batched WHERE feed = 'chargebacks'
    UNION SELECT batch_id, debited_on FROM batched WHERE debited_on IS NOT NULL
),
date_keys AS (
    SELECT fecha, row_number() OVER (ORDER BY min(batch_id), fecha NULLS LAST) AS date_key
    FROM mentions GROUP BY fecha
)
SELECT batch_id, feed, fecha AS payment_date, date_key, count(*) AS row_count,
    sum(money)::DECIMAL(28, 2) AS total_amount
FROM batched JOIN date_keys ON fecha = paid_on
GROUP BY batch_id, feed, fecha, date_key
