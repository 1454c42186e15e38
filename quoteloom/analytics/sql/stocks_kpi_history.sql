WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY symbol, current_price, change_amount, change_percent
                                   ORDER BY fetched_at) AS run
    FROM ($first_stock_quotes)
)
SELECT symbol, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
       current_price, change_amount, change_percent, count(*) AS quote_count
FROM numbered
GROUP BY symbol, run, current_price, change_amount, change_percent
