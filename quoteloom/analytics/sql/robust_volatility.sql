WITH RECURSIVE passes (symbol, total, kept, round_count) AS (
    SELECT symbol, count(*), list(current_price), 0 FROM ($first_stock_quotes) GROUP BY symbol
    UNION ALL
    SELECT symbol, total, list_filter(kept, lambda price: abs(price - mean) <= reach) AS fewer, round_count + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * (1 + 1e-12) * list_stddev_pop(kept) AS reach FROM passes)
    WHERE round_count < 10 AND list_min(kept) < list_max(kept) AND len(fewer) < len(kept)
)
SELECT symbol, len(kept) AS kept_count, total - kept_count AS dropped_count, round_count,
       list_avg(kept) AS mean_price, list_stddev_pop(kept) AS volatility,
       CASE WHEN list_sum(kept::VARCHAR[]::DECIMAL(38, 20)[]) <> 0 THEN volatility / mean_price END
           AS relative_volatility
FROM passes
QUALIFY round_count = max(round_count) OVER (PARTITION BY symbol)
