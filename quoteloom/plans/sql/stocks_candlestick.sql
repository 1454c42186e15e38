WITH quotes AS ($first_stock_quotes)
SELECT * EXCLUDE (quote_count, shown) FROM ($stock_candles) WHERE shown ORDER BY symbol, candle_time
