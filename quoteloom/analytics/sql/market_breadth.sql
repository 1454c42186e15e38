SELECT market_day, count(*) FILTER (close_price > previous_close) AS advancers,
       count(*) FILTER (close_price < previous_close) AS decliners,
       count(*) FILTER (close_price = previous_close) AS unchanged, median(daily_return) AS median_return,
       (sum(advancers - decliners) OVER (ORDER BY market_day))::BIGINT AS advance_line
FROM ($stock_returns)
GROUP BY market_day
