-- The coin quotes that came within 30 minutes of their own time. The stream keeps one per key.
SELECT DISTINCT crypto, last_updated_at, usd, usd_market_cap
FROM ($valid_messages)
WHERE asset_class = 'crypto'
  AND abs(epoch_us(broker_time) - epoch_us(last_updated_at)) < 1800000000
