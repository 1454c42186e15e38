-- The treemap of the relation `quotes`.
WITH prices AS (SELECT symbol AS asset, current_price AS price, market_timestamp AS moment FROM quotes)
SELECT * RENAME (asset AS symbol) FROM ($tiles)
