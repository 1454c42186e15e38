-- All rows of both raw tables under common names.
SELECT 'stocks' AS asset_class, symbol AS asset, fetched_at AS quote_time, current_price AS price,
       quote_id, loaded_at
FROM stock_quotes
UNION ALL
SELECT 'crypto', crypto, last_updated_at, usd, quote_id, loaded_at FROM crypto_quotes
