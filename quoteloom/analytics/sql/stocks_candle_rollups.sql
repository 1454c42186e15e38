SELECT grain, symbol, start AT TIME ZONE 'UTC' AS period_start,
       first(current_price ORDER BY market_timestamp, fetched_at) AS candle_open,
       max(current_price) AS candle_high, min(current_price) AS candle_low,
       last(current_price ORDER BY market_timestamp, fetched_at) AS candle_close,
       avg(current_price) AS trend_line, count(*) AS quote_count
FROM (
    SELECT *, unnest(['5min', 'hour', 'day', 'week', 'month']) AS grain,
           unnest([time_bucket(INTERVAL 5 MINUTE, market_clock), date_trunc('hour', market_clock),
                   date_trunc('day', market_clock), date_trunc('week', market_clock),
                   date_trunc('month', market_clock)]) AS start
    FROM ($first_stock_quotes)
    WHERE market_day IS NOT NULL
)
GROUP BY grain, symbol, start
