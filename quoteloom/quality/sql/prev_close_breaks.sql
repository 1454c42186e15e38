WITH days AS (
    SELECT symbol, market_day, last(current_price ORDER BY market_timestamp, fetched_at) AS close_price,
           first(prev_close ORDER BY market_timestamp, fetched_at) FILTER (prev_close > 0) AS reported_close
    FROM ($first_stock_quotes)
    WHERE current_price > 0 AND market_day IS NOT NULL
    GROUP BY symbol, market_day
)
SELECT symbol, market_day, lag(market_day) OVER history AS previous_day,
       lag(close_price) OVER history AS recorded_close, reported_close,
       reported_close / recorded_close AS close_ratio
FROM days
WINDOW history AS (PARTITION BY symbol ORDER BY market_day)
QUALIFY close_ratio < 0.9::DOUBLE OR close_ratio > 1.1::DOUBLE
