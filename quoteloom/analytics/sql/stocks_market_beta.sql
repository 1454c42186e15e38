SELECT symbol, count(*) AS day_count,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(daily_return, market) END AS beta,
       avg(daily_return) - beta * avg(market) AS alpha,
       CASE WHEN beta IS NOT NULL AND count(DISTINCT daily_return) > 1 THEN corr(daily_return, market) END
           AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY market_day) AS market FROM ($stock_returns))
GROUP BY symbol
HAVING day_count >= 12
