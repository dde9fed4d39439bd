-- Push requests with their envelope fault, delivery details and message bytes.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM push_requests
), judged AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'bad_body'
            WHEN json_type(doc) != 'OBJECT' THEN 'body_not_object'
            WHEN json_type(doc, '$.message') IS DISTINCT FROM 'OBJECT' THEN 'no_message'
            WHEN coalesce(json_type(doc, '$.message.data'), 'NULL') = 'NULL' THEN 'no_data'
            WHEN json_type(doc, '$.message.data') != 'VARCHAR' OR NOT regexp_full_match(
                doc ->> '$.message.data',
                '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
            ) THEN 'bad_base64'
        END AS envelope_fault
    FROM parsed
)
SELECT request_id, received_at, body, envelope_fault,
    CASE WHEN json_type(doc, '$.message.messageId') = 'VARCHAR'
        THEN doc ->> '$.message.messageId' END AS message_id,
    CASE WHEN json_type(doc, '$.message.publishTime') = 'VARCHAR'
        THEN doc ->> '$.message.publishTime' END AS publish_time,
    CASE WHEN json_type(doc, '$.subscription') = 'VARCHAR'
        THEN doc ->> '$.subscription' END AS subscription,
    from_base64(CASE WHEN envelope_fault IS NULL THEN doc ->> '$.message.data' END) AS payload
FROM judged
