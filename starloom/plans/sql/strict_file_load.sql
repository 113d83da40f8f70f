WITH verdicts AS (
    SELECT file_id, true AS bad FROM checked_lines WHERE malformed IS NOT NULL
    UNION ALL SELECT file_id, fault IS NOT NULL FROM landed
),
counted AS (
    SELECT feed, file_name, count(*) FILTER (bad) AS bad_lines, count(bad) AS line_count
    FROM routed_files LEFT JOIN verdicts USING (file_id) GROUP BY feed, file_name
)
SELECT feed, file_name, if(bad_lines = 0, 'loaded', 'refused') AS status, bad_lines,
    if(bad_lines = 0, line_count, 0) AS rows_loaded
FROM counted
