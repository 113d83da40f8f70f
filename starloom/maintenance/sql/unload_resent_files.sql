WITH contents AS (
    SELECT feed, file_id, arrived_at, list(line_text ORDER BY line_no) AS content
    FROM routed_lines GROUP BY ALL
),
verdicts AS (
    SELECT file_id,
        row_number() OVER (PARTITION BY feed, content ORDER BY arrived_at, file_id) = 1 AS kept
    FROM contents
)
SELECT feed, file_name, count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_unloaded
FROM landed JOIN verdicts USING (file_id)
WHERE fault IS NULL GROUP BY feed, file_name
