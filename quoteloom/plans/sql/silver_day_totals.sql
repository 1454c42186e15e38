SELECT asset_class, (quote_time AT TIME ZONE 'UTC')::DATE AS silver_day, count(*) AS quote_count,
       count(DISTINCT asset) AS asset_count, avg(price) AS mean_price,
       min(quote_time) AS first_time, max(quote_time) AS last_time
FROM (
    SELECT 'stocks' AS asset_class, symbol AS asset, current_price AS price, fetched_at AS quote_time
    FROM ($first_stock_quotes)
    UNION ALL
    SELECT 'crypto', crypto, usd_price, last_updated_at FROM ($crypto_silver_load)
)
GROUP BY asset_class, silver_day
