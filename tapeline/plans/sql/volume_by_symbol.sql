-- uses: trades
SELECT symbol, count(*) AS event_count, sum(quantity) AS total_quantity, sum(trade_value) AS notional,
    count(*) / (SELECT count(*) FROM trades) AS event_share,
    rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM trades
GROUP BY symbol
