-- The treemap of the relation `quotes`.
WITH prices AS (
    SELECT crypto AS asset, usd_price AS price, last_updated_at AS moment FROM ($conformed_coins)
)
SELECT * EXCLUDE (price_day) RENAME (asset AS crypto) FROM ($tiles)
