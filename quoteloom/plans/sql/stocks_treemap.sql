WITH quotes AS ($first_stock_quotes)
SELECT * EXCLUDE (price_day) FROM ($stock_tiles) ORDER BY symbol
