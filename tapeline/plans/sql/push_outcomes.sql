-- uses: deliveries
SELECT request_id,
    CASE
        WHEN fault IS NULL THEN 200
        WHEN fault IN ('bad_body', 'no_message', 'no_data', 'bad_base64') THEN 400
        ELSE 500
    END AS outcome_code,
    if(fault IS NULL, 'ok', 'error') AS status,
    fault,
    if(fault IS NULL, event_id, NULL) AS event_id
FROM deliveries
WHERE path = 'push'
