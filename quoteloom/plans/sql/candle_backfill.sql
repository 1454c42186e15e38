SELECT * EXCLUDE (shown)
FROM (
    (WITH quotes AS ($early_stock_quotes) SELECT *, false AS rebuilt FROM ($stock_candles))
    UNION ALL
    (WITH quotes AS ($first_stock_quotes) SELECT *, true FROM ($stock_candles))
)
WHERE rebuilt = (candle_time BETWEEN DATE '2026-02-09' AND DATE '2026-02-20')
