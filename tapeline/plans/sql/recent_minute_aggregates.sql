SELECT row_number() OVER (ORDER BY window_start DESC, symbol) AS position,
    * REPLACE (avg_price::DOUBLE AS avg_price, total_quantity::DOUBLE AS total_quantity)
FROM minute_aggregates
QUALIFY position <= 20
