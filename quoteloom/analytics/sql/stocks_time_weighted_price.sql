WITH weighted AS (
    SELECT *, coalesce(epoch(lead(market_timestamp) OVER day) - epoch(market_timestamp), 0) AS weight
    FROM ($first_stock_quotes)
    WHERE market_day IS NOT NULL
    WINDOW day AS (PARTITION BY symbol, market_day ORDER BY market_timestamp, fetched_at)
)
SELECT symbol, market_day, sum(weight)::BIGINT AS covered_seconds,
       sum(weight * current_price) / nullif(sum(weight), 0) AS weighted_price,
       avg(current_price) AS plain_mean
FROM weighted
GROUP BY symbol, market_day
