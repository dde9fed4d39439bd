-- uses: log_entries
WITH requests AS (
    SELECT minute_no, http_request.status,
        1000 * try_cast(regexp_extract(http_request.latency, '^(\d+(\.\d+)?)s$', 1) AS DOUBLE) AS ms
    FROM log_entries
    WHERE is_push
)
SELECT to_timestamp(floor(minute_no / 5) * 300) AS window_start, count(*) AS request_count,
    count(*) FILTER (status = 200) AS ok_count,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_error_count,
    count(*) FILTER (status >= 500) AS server_error_count,
    quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms
FROM requests
GROUP BY ALL
