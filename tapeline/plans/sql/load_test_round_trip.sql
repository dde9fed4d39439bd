-- uses: runs, checked_lines
WITH passing AS (
    SELECT run_id
    FROM checked_lines JOIN runs USING (run_id)
    GROUP BY run_id, expected_size
    HAVING count(*) = expected_size AND sum(len(failed)) = 0
), stored AS (
    SELECT *
    FROM checked_lines SEMI JOIN passing USING (run_id)
    WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_id) = 1
)
SELECT symbol, to_timestamp(floor(epoch(event_timestamp) / 60) * 60) AS window_start,
    count(*) AS event_count,
    (((2 * (sum(price) * 100000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
        * 0.00000001)::DECIMAL(18, 8) AS avg_price,
    sum(quantity)::DECIMAL(18, 8) AS total_quantity,
    min(event_timestamp) AS first_event_timestamp,
    max(event_timestamp) AS last_event_timestamp
FROM stored
GROUP BY ALL
