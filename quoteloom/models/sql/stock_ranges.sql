-- How wide each stock's day was at its last sound quote; what the range model forecasts.
SELECT symbol, market_day,
       last(day_high / day_low - 1 ORDER BY market_timestamp, fetched_at) AS actual_range
FROM ($first_stock_quotes)
WHERE market_day IS NOT NULL AND day_low > 0 AND day_low <= day_high
GROUP BY symbol, market_day
