-- The silver form of the relation `quotes`.
SELECT crypto,
       round(usd::VARCHAR::DECIMAL(38, 20), 5)::VARCHAR::DOUBLE AS usd_price,
       round(usd_market_cap::VARCHAR::DECIMAL(38, 20), 5)::VARCHAR::DOUBLE AS market_cap,
       usd_24h_vol,
       round(usd_24h_change::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS change_24hr,
       last_updated_at
FROM quotes
