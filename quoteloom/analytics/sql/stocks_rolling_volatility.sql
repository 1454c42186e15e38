SELECT symbol, market_day, close_price, daily_return,
       CASE WHEN count(daily_return) OVER latest = 12 THEN stddev_pop(daily_return) OVER latest END AS volatility_12
FROM ($stock_closes)
WINDOW latest AS (PARTITION BY symbol ORDER BY market_day ROWS 11 PRECEDING)
