WITH files AS (
    SELECT feed, time_bucket(INTERVAL 15 MINUTE, arrived_at) + INTERVAL 15 MINUTE AS run_at,
        (SELECT count(*) FROM checked_lines l
            WHERE l.file_id = r.file_id AND malformed IS NULL) AS n
    FROM routed_files r
),
runs AS (
    SELECT unnest(generate_series(min(run_at), max(run_at), INTERVAL 15 MINUTE)) AS run_at
    FROM files
)
SELECT run_at, count(feed) AS file_count,
    sum(if(feed = 'payments', n, 0))::BIGINT AS payment_rows,
    sum(if(feed = 'chargebacks', n, 0))::BIGINT AS chargeback_rows,
    if(sum(n) > 0, 'load', 'skip') AS action
FROM runs LEFT JOIN files USING (run_at) GROUP BY run_at
