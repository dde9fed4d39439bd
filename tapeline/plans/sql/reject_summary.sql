-- uses: deliveries
WITH dated AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS arrival_date,
        count(*) OVER (PARTITION BY path, arrival_date) AS delivered
    FROM deliveries
), causes AS (
    SELECT *, unnest(string_split(if(fault = 'contract', broken_fields, ''), ',')) AS field_name
    FROM dated
    WHERE fault IS NOT NULL
)
SELECT path, arrival_date, fault, field_name, count(*) AS reject_count,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    count(*) / max(delivered) AS reject_share
FROM causes
GROUP BY ALL
