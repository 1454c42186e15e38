-- Each coin's last quote of the day with a positive price and cap.
SELECT market_day, crypto, usd, usd_market_cap AS market_cap, usd_24h_vol
FROM ($first_coin_quotes)
WHERE usd > 0 AND usd_market_cap > 0
QUALIFY last_updated_at = max(last_updated_at) OVER (PARTITION BY crypto, market_day)
