SELECT feed, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (fault IS NULL) AS loadable_rows,
    count(*) FILTER (fault = 'bad_date') AS bad_date_rows,
    count(*) FILTER (fault = 'missing_flag') AS missing_flag_rows,
    count(*) FILTER (fault = 'too_long') AS too_long_rows
FROM staged GROUP BY feed, window_start
