-- The rows of all five gold tables for the relations `stocks` and `coins`.
(
    WITH quotes AS (FROM stocks)
    SELECT 'gold_stocks_kpi' AS table_name, * FROM ($stock_cards)
    UNION ALL BY NAME SELECT 'gold_stocks_treechart' AS table_name, * FROM ($stock_tiles)
    UNION ALL BY NAME SELECT 'gold_stocks_candlestick' AS table_name, * FROM ($stock_candles) WHERE shown
)
UNION ALL BY NAME
(
    WITH quotes AS (FROM coins)
    SELECT 'gold_crypto_kpi' AS table_name, * FROM ($coin_cards)
    UNION ALL BY NAME SELECT 'gold_crypto_treechart' AS table_name, * FROM ($coin_tiles)
)
