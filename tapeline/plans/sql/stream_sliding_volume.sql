-- uses: trades
SELECT symbol, minute_start - to_minutes(age) AS window_start,
    minute_start + to_minutes(5 - age) AS window_end, count(*) AS event_count,
    sum(quantity) AS total_quantity, sum(trade_value) AS notional, avg(price::DOUBLE) AS avg_price
FROM (SELECT *, unnest(range(5)) AS age FROM trades)
GROUP BY ALL
