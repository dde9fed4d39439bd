-- uses: log_entries
SELECT to_timestamp(floor(minute_no / 15) * 900) AS slot_start,
    count(*) FILTER (
        resource_type = 'cloud_run_job' AND resource_name = 'silver-refresh-job'
        AND job_audit.method_name = '/Jobs.RunJob'
        AND contains(job_audit.status_message, 'completed successfully')
    ) AS completed_count,
    count(*) FILTER (source = 'refresh' AND status = 'ok') AS success_count,
    count(*) FILTER (source = 'refresh' AND status = 'error') AS error_count,
    completed_count = success_count AS corroborated
FROM log_entries
GROUP BY slot_start
HAVING completed_count + success_count + error_count > 0
