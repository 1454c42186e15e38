-- Per symbol and poll time, the priced raw row that was loaded first.
SELECT *, market_timestamp AT TIME ZONE 'UTC' AS market_clock, market_clock::DATE AS market_day
FROM stock_quotes
WHERE symbol IS NOT NULL AND isfinite(current_price)
QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY quote_id) = 1
