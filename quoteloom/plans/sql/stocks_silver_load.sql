WITH quotes AS ($first_stock_quotes)
SELECT * FROM ($conformed_stocks)
