SELECT object_key, crypto, usd, usd_market_cap, usd_24h_vol, usd_24h_change, last_updated_at
FROM ($decoded_objects)
WHERE asset_class = 'crypto' AND reason IS NULL
