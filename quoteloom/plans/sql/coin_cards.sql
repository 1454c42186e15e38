-- The KPI cards of the relation `quotes`.
SELECT crypto, usd_price AS current_price, market_cap,
       round(usd_24h_vol::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS trading_volume_24h,
       trading_volume_24h / nullif(market_cap, 0) AS market_cap_ratio
FROM ($conformed_coins)
QUALIFY last_updated_at = max(last_updated_at) OVER (PARTITION BY crypto)
