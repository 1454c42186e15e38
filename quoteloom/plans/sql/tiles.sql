-- The treemap of the relation `prices` (asset, price, moment).
WITH dated AS (
    SELECT *, (moment AT TIME ZONE 'UTC')::DATE AS day, max(day) OVER () AS price_day FROM prices
)
SELECT asset, avg(price) FILTER (day = price_day) AS avg_price, stddev_pop(price) AS volatility,
       CASE WHEN sum(price::VARCHAR::DECIMAL(38, 20)) <> 0 THEN volatility / avg(price) END
           AS relative_volatility,
       price_day
FROM dated
GROUP BY asset, price_day
HAVING avg_price IS NOT NULL
