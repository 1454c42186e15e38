WITH counted AS (
    SELECT DISTINCT symbol, t, fetched_at, price
    FROM ($valid_messages)
    WHERE asset_class = 'stocks' AND abs(epoch_us(broker_time) - epoch_us(market_timestamp)) < 600000000
)
SELECT symbol, to_timestamp(t - t % 60) AS minute_start,
       first(price ORDER BY t, fetched_at, price) AS candle_open,
       max(price) AS candle_high, min(price) AS candle_low,
       last(price ORDER BY t, fetched_at, price) AS candle_close, count(*) AS quote_count
FROM counted
WHERE t - t % 60 + 60 + 1200 <= (SELECT max(t) FROM counted)
GROUP BY symbol, minute_start
