SELECT f.folder, f.file_name, 'stg_' || r.feed AS target_table, count(line_no) AS lines_read,
    count(line_no) - count(malformed) AS rows_imported, count(malformed) AS rows_malformed
FROM feed_files f
LEFT JOIN routed_files r USING (file_id)
LEFT JOIN checked_lines USING (file_id)
GROUP BY f.file_id, f.folder, f.file_name, r.feed
