WITH closing AS (
    SELECT * FROM ($first_stock_quotes)
    WHERE market_day IS NOT NULL AND change_percent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, market_day ORDER BY market_timestamp DESC, fetched_at DESC) = 1
)
SELECT market_day, CASE WHEN change_percent > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY market_day, side ORDER BY abs(change_percent) DESC, symbol))::INT AS place,
       symbol, current_price, change_percent
FROM closing
WHERE change_percent <> 0
QUALIFY place <= 10
