-- Per coin and time, the priced raw row that was loaded first.
SELECT *, (last_updated_at AT TIME ZONE 'UTC')::DATE AS market_day
FROM crypto_quotes
WHERE crypto IS NOT NULL AND isfinite(usd)
QUALIFY row_number() OVER (PARTITION BY crypto, last_updated_at ORDER BY quote_id) = 1
