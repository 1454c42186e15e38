SELECT * EXCLUDE (quote_count, shown)
FROM (
    (WITH quotes AS ($early_stock_quotes) SELECT *, 1 AS last_run FROM ($stock_candles))
    UNION ALL
    (WITH quotes AS ($first_stock_quotes) SELECT *, 2 FROM ($stock_candles))
)
WHERE shown
QUALIFY last_run = max(last_run) OVER (PARTITION BY symbol, candle_time)
