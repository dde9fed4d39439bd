-- uses: opened_requests
SELECT request_id, envelope_fault, message_id, publish_time, subscription,
    octet_length(payload) AS data_bytes, try(decode(payload)) AS data_text
FROM opened_requests
