SELECT asset_class, asset, quote_time, count(*) AS row_count, count(DISTINCT price) AS price_count,
       first(price ORDER BY quote_id) AS kept_price, last(price ORDER BY quote_id) AS last_price,
       min(price) AS min_price, max(price) AS max_price
FROM ($raw_rows)
WHERE asset IS NOT NULL AND isfinite(price)
GROUP BY asset_class, asset, quote_time
HAVING price_count > 1
