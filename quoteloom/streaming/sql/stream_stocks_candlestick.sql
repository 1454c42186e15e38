WITH quotes AS (SELECT * FROM ($first_messages) WHERE asset_class = 'stocks')
SELECT * EXCLUDE (quote_count) FROM ($stock_candles)
