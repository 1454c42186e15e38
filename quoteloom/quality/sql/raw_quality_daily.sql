SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (symbol IS NULL) AS no_symbol,
       count(*) FILTER ((isfinite(current_price) AND current_price > 0) IS NOT TRUE) AS bad_price,
       count(*) FILTER ((epoch(market_timestamp) > 0 AND market_timestamp <= fetched_at) IS NOT TRUE)
           AS bad_market_time,
       count(*) FILTER (current_price < day_low OR current_price > day_high) AS outside_range,
       count(*) FILTER (abs(current_price - prev_close - change_amount) > 0.01::DOUBLE) AS change_mismatch,
       count(*) FILTER (symbol IS NOT NULL AND copy > 1) AS repeated_key
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY quote_id) AS copy FROM stock_quotes)
GROUP BY load_day
