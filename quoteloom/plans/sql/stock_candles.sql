-- All daily candles of the relation `quotes`; `shown` marks each symbol's twelve latest.
SELECT symbol, (market_timestamp AT TIME ZONE 'UTC')::DATE AS candle_time,
       min(day_low) AS candle_low, max(day_high) AS candle_high,
       first(current_price ORDER BY market_timestamp, fetched_at) AS candle_open,
       last(current_price ORDER BY market_timestamp, fetched_at) AS candle_close,
       avg(current_price) AS trend_line, count(*) AS quote_count,
       rank() OVER (PARTITION BY symbol ORDER BY candle_time DESC) <= 12 AS shown
FROM ($conformed_stocks)
WHERE market_timestamp IS NOT NULL
GROUP BY symbol, candle_time
