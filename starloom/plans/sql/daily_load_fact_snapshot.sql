WITH runs AS (
    SELECT DISTINCT arrived_at::DATE AS run_date, unnest(['payments', 'chargebacks']) AS fact
    FROM routed_files
)
SELECT run_date, 'fact_' || fact AS fact_name, count(feed) AS row_count,
    count(*) FILTER (arrived_at::DATE = run_date) AS rows_added,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS total_amount
FROM runs
LEFT JOIN landed ON feed = fact AND fault IS NULL AND arrived_at::DATE <= run_date
GROUP BY run_date, fact
