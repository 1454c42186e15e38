SELECT asset_class, to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start, count(*) AS poll_count,
       count(*) FILTER (http_status BETWEEN 200 AND 399) AS answered,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       poll_count - answered - rate_limited - no_answer AS failed,
       count(DISTINCT symbol) AS asset_count,
       asset_count - count(DISTINCT symbol) FILTER (http_status BETWEEN 200 AND 399) AS unserved_assets
FROM (SELECT 'stocks' AS asset_class, * FROM stock_polls UNION ALL SELECT 'crypto', * FROM crypto_polls)
GROUP BY asset_class, hour_start
