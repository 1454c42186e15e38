WITH quotes AS (
    SELECT * FROM ($first_stock_quotes)
    WHERE (current_price <= 0 OR current_price < day_low OR current_price > day_high) IS NOT TRUE
)
SELECT symbol, candle_time, candle_low, candle_high, candle_open, candle_close, trend_line,
       current_price, volatility
FROM ($stock_candles)
JOIN ($stock_cards) USING (symbol)
LEFT JOIN ($stock_tiles) USING (symbol)
WHERE shown
