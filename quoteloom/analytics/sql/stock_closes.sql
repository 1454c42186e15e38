-- Each stock's daily close, with its return since the close before.
SELECT symbol, market_day, last(current_price ORDER BY market_timestamp, fetched_at) AS close_price,
       lag(close_price) OVER (PARTITION BY symbol ORDER BY market_day) AS previous_close,
       close_price / previous_close - 1 AS daily_return
FROM ($first_stock_quotes)
WHERE current_price > 0 AND market_day IS NOT NULL
GROUP BY symbol, market_day
