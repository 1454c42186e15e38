WITH quotes AS (SELECT * FROM ($first_objects) WHERE asset_class = 'stocks')
SELECT * EXCLUDE (quote_count, shown, fetched_at, price_day)
FROM ($stock_candles)
JOIN ($stock_cards) USING (symbol)
LEFT JOIN ($stock_tiles) USING (symbol)
WHERE shown
