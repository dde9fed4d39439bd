-- The minute rollup of the stored trades. The mean is divided in whole hundred-millionths.
-- uses: trades
SELECT symbol, minute_start AS window_start, count(*) AS event_count,
    (((2 * (sum(price) * 100000000)::HUGEINT + sign(sum(price)) * count(*)) // (2 * count(*)))::BIGINT
        * 0.00000001)::DECIMAL(18, 8) AS avg_price,
    sum(quantity)::DECIMAL(18, 8) AS total_quantity,
    min(event_timestamp) AS first_event_timestamp,
    max(event_timestamp) AS last_event_timestamp
FROM trades
GROUP BY ALL
