SELECT symbol, fetched_at, current_price, count(*) OVER span AS quote_count,
       min(current_price) OVER span AS low_24h, max(current_price) OVER span AS high_24h,
       avg(current_price) OVER span AS mean_24h
FROM ($first_stock_quotes)
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(fetched_at) RANGE 86399999999 PRECEDING)
