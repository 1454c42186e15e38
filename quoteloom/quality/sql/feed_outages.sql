SELECT asset_class, quote_time AS silent_from,
       lead(quote_time) OVER (PARTITION BY asset_class ORDER BY quote_time) AS back_at,
       (epoch(coalesce(back_at, max(quote_time) OVER ())) - epoch(quote_time))::BIGINT AS silent_seconds
FROM (SELECT DISTINCT asset_class, quote_time FROM ($raw_rows))
QUALIFY silent_seconds > 3600
