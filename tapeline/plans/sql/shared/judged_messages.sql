-- Every distinct message of the topic, the push path and the load-test files, with its verdict.
-- uses: opened_requests
WITH payloads AS (
    SELECT payload FROM topic_records
    UNION SELECT payload FROM opened_requests
    UNION SELECT encode(line_text) FROM batch_lines
), texts AS (
    SELECT payload, try(decode(payload)) AS raw_payload FROM payloads
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS doc FROM texts
), spelled AS (
    SELECT *,
        '\s*\+?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?\s*' AS unsigned,
        doc ->> '$.price' AS price_text,
        doc ->> '$.quantity' AS quantity_text,
        doc ->> '$.event_timestamp' AS time_text,
        regexp_extract(
            time_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']
        ) AS iso,
        CASE WHEN regexp_full_match(time_text, '[+-]?\d+')
            THEN try_cast(time_text AS BIGINT)::HUGEINT END AS epoch
    FROM parsed
), typed AS (
    SELECT payload, raw_payload, doc,
        CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN doc ->> '$.event_id' END AS event_id,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        regexp_full_match(price_text, unsigned)
            AND regexp_matches(price_text, '^[^eE]*[1-9]') AS price_ok,
        regexp_full_match(quantity_text, unsigned)
            AND regexp_matches(quantity_text, '^[^eE]*[1-9]') AS quantity_ok,
        try_cast(try_cast(regexp_replace(price_text, '[_\s]', '', 'g') AS DECIMAL(38, 8))
            AS DECIMAL(18, 8)) AS price,
        try_cast(try_cast(regexp_replace(quantity_text, '[_\s]', '', 'g') AS DECIMAL(38, 8))
            AS DECIMAL(18, 8)) AS quantity,
        coalesce(
            epoch * if(abs(epoch) > 20000000000, 1000, 1000000),
            epoch_us(try_cast(iso.day AS DATE))
                + 1000000 * (('0' || iso.hh)::BIGINT * 3600 + ('0' || iso.mm)::BIGINT * 60
                    + ('0' || iso.ss)::BIGINT
                    + if(iso.sign = '-', 60, -60)
                        * (('0' || iso.zone_hh)::BIGINT * 60 + ('0' || iso.zone_mm)::BIGINT))
                + rpad(iso.fraction, 6, '0')::BIGINT
        ) AS micros,
        make_timestamptz(CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
            THEN micros::BIGINT END) AS event_timestamp
    FROM spelled
), checked AS (
    SELECT *, concat_ws(',',
        if(event_id != '', NULL, 'event_id'),
        if(event_timestamp IS NOT NULL, NULL, 'event_timestamp'),
        if(coalesce((doc -> '$.event_type')::VARCHAR, '"trade"') = '"trade"', NULL, 'event_type'),
        if(price_ok, NULL, 'price'),
        if(quantity_ok, NULL, 'quantity'),
        if(coalesce((doc -> '$.schema_version')::VARCHAR, '"1.0"') = '"1.0"', NULL, 'schema_version'),
        if(symbol != '', NULL, 'symbol')
    ) AS broken_fields
    FROM typed
)
SELECT payload, raw_payload, doc, event_id, symbol, price, quantity, event_timestamp, broken_fields,
    CASE
        WHEN payload IS NOT NULL AND raw_payload IS NULL THEN 'bad_utf8'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
        WHEN broken_fields != '' THEN 'contract'
        WHEN price IS NULL OR quantity IS NULL THEN 'overflow'
    END AS fault
FROM checked
