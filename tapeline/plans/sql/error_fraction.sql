-- uses: log_entries
SELECT to_timestamp(floor(minute_no / 5) * 300) AS window_start,
    count(*) FILTER (status = 'ok') AS ok_count, count(*) FILTER (status = 'error') AS error_count,
    error_count / nullif(ok_count + error_count, 0) AS error_fraction
FROM log_entries
WHERE source = 'worker'
GROUP BY window_start
