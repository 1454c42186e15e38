SELECT 'stocks' AS asset_class, symbol AS asset, fetched_at AS quote_time, market_timestamp AS market_time,
       current_price AS price, change_percent, day_low, day_high,
       NULL::DOUBLE AS market_cap, NULL::DOUBLE AS volume_24h
FROM ($first_stock_quotes)
UNION ALL
SELECT 'crypto', crypto, last_updated_at, last_updated_at, usd, usd_24h_change, NULL, NULL,
       usd_market_cap, usd_24h_vol
FROM ($first_coin_quotes)
