-- uses: attempts
SELECT message_id, min(arrived_at) AS first_received_at,
    max(arrived_at) FILTER (attempt_no = 5) AS dead_at,
    max(fault) FILTER (attempt_no = 5) AS fault,
    max(body) FILTER (attempt_no = 5) AS body,
    count(*) AS attempts
FROM attempts
GROUP BY message_id
HAVING count(attempts.fault) FILTER (attempt_no <= 5) = 5
