WITH contents AS (
    SELECT feed, file_id, file_name, arrived_at, list(line_text ORDER BY line_no) AS content
    FROM routed_lines GROUP BY ALL
)
SELECT feed, file_name, first_value(file_name) OVER copies AS original_file_name,
    len(content) AS line_count
FROM contents
WINDOW copies AS (PARTITION BY feed, content ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER copies > 1
