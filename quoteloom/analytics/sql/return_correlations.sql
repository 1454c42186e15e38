-- The correlation of every two stocks that can be compared.
WITH returns AS ($stock_returns)
SELECT own.symbol, other.symbol AS peer, corr(own.daily_return, other.daily_return) AS correlation,
       count(*) AS common_days
FROM returns AS own
JOIN returns AS other ON own.market_day = other.market_day AND own.symbol <> other.symbol
GROUP BY own.symbol, other.symbol
HAVING common_days >= 20
   AND min(own.daily_return) < max(own.daily_return)
   AND min(other.daily_return) < max(other.daily_return)
