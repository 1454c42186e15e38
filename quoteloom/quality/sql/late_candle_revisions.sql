SELECT symbol, market_day AS candle_time, count(*) AS quote_count, count(*) FILTER (late) AS late_count,
       last(current_price ORDER BY market_timestamp, fetched_at) FILTER (NOT late) AS timely_close,
       last(current_price ORDER BY market_timestamp, fetched_at) AS final_close,
       avg(current_price) FILTER (NOT late) AS timely_trend, avg(current_price) AS final_trend
FROM (SELECT *, epoch(loaded_at) - epoch(fetched_at) > 3600 AS late FROM ($first_stock_quotes))
WHERE market_day IS NOT NULL
GROUP BY symbol, market_day
HAVING late_count > 0
