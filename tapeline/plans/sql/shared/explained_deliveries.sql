-- Deliveries with the sentence that explains their fault.
-- uses: deliveries
SELECT *,
    CASE fault
        WHEN 'bad_utf8' THEN 'the message is not UTF-8 text'
        WHEN 'bad_json' THEN 'the message is not valid JSON'
        WHEN 'not_object' THEN 'the message is not a JSON object'
        WHEN 'contract' THEN 'invalid or missing fields: ' || replace(broken_fields, ',', ', ')
        WHEN 'overflow' THEN 'the price or quantity is too large to store'
    END AS explanation
FROM deliveries
