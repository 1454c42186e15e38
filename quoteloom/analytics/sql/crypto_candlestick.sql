SELECT crypto, market_day AS candle_time, min(usd) AS candle_low, max(usd) AS candle_high,
       arg_min(usd, last_updated_at) AS candle_open, arg_max(usd, last_updated_at) AS candle_close,
       avg(usd) AS trend_line
FROM ($first_coin_quotes)
GROUP BY crypto, market_day
QUALIFY rank() OVER (PARTITION BY crypto ORDER BY market_day DESC) <= 12
