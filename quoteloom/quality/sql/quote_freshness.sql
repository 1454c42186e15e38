WITH steps AS (
    SELECT *, epoch(lead(quote_time) OVER (PARTITION BY asset_class, asset ORDER BY quote_time))
              - epoch(quote_time) AS gap
    FROM ($unified_quotes)
)
SELECT asset_class, asset, count(*) AS quote_count, max(quote_time) AS last_quote_time,
       (epoch(max(max(quote_time)) OVER (PARTITION BY asset_class)) - epoch(last_quote_time))::BIGINT AS age_seconds,
       age_seconds > 3600 AS stale, max(gap)::BIGINT AS longest_gap_seconds,
       first(quote_time ORDER BY gap DESC, quote_time) FILTER (gap IS NOT NULL) AS gap_start
FROM steps
GROUP BY asset_class, asset
